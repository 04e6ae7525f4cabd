"""Sequence-pattern jobs over the readings, per sensor, in event order (time, ties by seq).

Low: ``vc < 40``; high: ``vc >= 40``; a null level is neither but is still a row.
All matches are returned, overlapping ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import sequences as sq
from tidewater.plans.sensors import LOW_HIGH_THRESHOLD, readings



def low():
    """A low reading: ``vc < 40`` (null when the level is null)."""
    return F.col("vc") < LOW_HIGH_THRESHOLD


def high():
    """A high reading: ``vc >= 40`` (null when the level is null)."""
    return F.col("vc") >= LOW_HIGH_THRESHOLD


WITHIN_MS = 3000


def _stream(spark: SparkSession, root: str) -> sq.Stream:
    return sq.Stream(readings(spark, root), "sensor_id", "ts_ms", "seq")


def match_single(spark: SparkSession, root: str) -> DataFrame:
    """Every low reading is a match of its own."""
    return sq.match_where(_stream(spark, root), low())


MATCH_SINGLE_SQL = "select seq, sensor_id, ts_ms, vc from readings where vc < 40"


def match_combined_condition(spark: SparkSession, root: str) -> DataFrame:
    """One step whose condition is ``(low and vc > 30) or vc > 100``."""
    return sq.match_where(_stream(spark, root), (low() & (F.col("vc") > 30)) | (F.col("vc") > 100))


MATCH_COMBINED_CONDITION_SQL = """
select seq, sensor_id, ts_ms, vc from readings where (vc < 40 and vc > 30) or vc > 100
"""


def match_times(spark: SparkSession, root: str) -> DataFrame:
    """A low reading twice, other readings allowed between."""
    return sq.match_times(_stream(spark, root), low(), 2)


MATCH_TIMES_SQL = """
with l as (select sensor_id, seq, ts_ms, lead(seq) over w as s2, lead(ts_ms) over w as t2
  from readings where vc < 40 window w as (partition by sensor_id order by ts_ms, seq))
select sensor_id, [seq, s2] as a_seqs, ts_ms as first_ts_ms, t2 as last_ts_ms from l where s2 is not null
"""


def match_times_range(spark: SparkSession, root: str) -> DataFrame:
    """A low reading two to four times, other readings allowed between."""
    return sq.match_times_range(_stream(spark, root), low(), 2, 4)


MATCH_TIMES_RANGE_SQL = """
with l as (select sensor_id, seq, ts_ms,
  list(struct_pack(s := seq, t := ts_ms)) over (partition by sensor_id order by ts_ms, seq
    rows between current row and 3 following) as nx
  from readings where vc < 40)
select sensor_id, list_transform(nx[1:n], lambda x: x.s) as a_seqs, ts_ms as first_ts_ms, nx[n].t as last_ts_ms
from l, range(2, 5) r(n) where len(nx) >= n
"""


def match_one_or_more(spark: SparkSession, root: str) -> DataFrame:
    """A low reading one or more times within three seconds."""
    return sq.match_loop_within(_stream(spark, root), low(), 1, WITHIN_MS - 1)


def match_times_or_more(spark: SparkSession, root: str) -> DataFrame:
    """A low reading two or more times within three seconds."""
    return sq.match_loop_within(_stream(spark, root), low(), 2, WITHIN_MS - 1)


_LOOP_SQL = """
with l as (select sensor_id, seq, ts_ms, row_number() over (partition by sensor_id order by ts_ms, seq) as rk
  from readings where vc < 40),
p as (select a.sensor_id, a.rk as r0, a.ts_ms as t0, b.rk as r1, b.ts_ms as t1
  from l a join l b on a.sensor_id = b.sensor_id and b.rk >= a.rk and b.ts_ms - a.ts_ms < 3000
  where b.rk - a.rk + 1 >= {min_len})
select p.sensor_id, list(q.seq order by q.rk) as a_seqs, p.t0 as first_ts_ms, p.t1 as last_ts_ms
from p join l q on q.sensor_id = p.sensor_id and q.rk between p.r0 and p.r1
group by p.sensor_id, p.r0, p.t0, p.r1, p.t1
"""
MATCH_ONE_OR_MORE_SQL = _LOOP_SQL.format(min_len=1)
MATCH_TIMES_OR_MORE_SQL = _LOOP_SQL.format(min_len=2)


def match_until(spark: SparkSession, root: str) -> DataFrame:
    """A low reading two or more times until a high reading stops the loop, within three seconds."""
    return sq.match_loop_within(_stream(spark, root), low(), 2, WITHIN_MS - 1, stop=high())


def match_next(spark: SparkSession, root: str) -> DataFrame:
    """A low reading directly followed by a high reading."""
    return sq.match_next(_stream(spark, root), low(), high())


_NEXT_CTE = """
with n as (select sensor_id, seq, ts_ms, vc, lead(seq) over w as nseq, lead(ts_ms) over w as nts,
  lead(vc) over w as nvc from readings window w as (partition by sensor_id order by ts_ms, seq))
"""
MATCH_NEXT_SQL = _NEXT_CTE + """
select sensor_id, [seq] as a_seqs, nseq as b_seq, ts_ms as first_ts_ms, nts as last_ts_ms
from n where vc < 40 and nvc >= 40
"""


def match_within(spark: SparkSession, root: str) -> DataFrame:
    """A low reading directly followed by a high one less than three seconds later."""
    return sq.match_next(_stream(spark, root), low(), high(), max_gap=WITHIN_MS - 1)


MATCH_WITHIN_SQL = MATCH_NEXT_SQL + " and nts - ts_ms < 3000"


def match_not_next(spark: SparkSession, root: str) -> DataFrame:
    """A low reading whose very next reading exists and is not high."""
    return sq.match_not_next(_stream(spark, root), low(), high())


MATCH_NOT_NEXT_SQL = _NEXT_CTE + """
select sensor_id, seq as a_seq, nseq as next_seq from n
where vc < 40 and nseq is not null and (nvc is null or nvc < 40)
"""


def match_consecutive(spark: SparkSession, root: str) -> DataFrame:
    """A low reading twice with no other reading between."""
    return sq.match_consecutive(_stream(spark, root), low())


MATCH_CONSECUTIVE_SQL = _NEXT_CTE + """
select sensor_id, [seq, nseq] as a_seqs, ts_ms as first_ts_ms, nts as last_ts_ms from n where vc < 40 and nvc < 40
"""


def match_followed_by(spark: SparkSession, root: str) -> DataFrame:
    """A low reading with the first later high reading."""
    return sq.match_followed_by(_stream(spark, root), low(), high())


_FOLLOW_CTE = """
with o as (select *, row_number() over (partition by sensor_id order by ts_ms, seq) as rk from readings),
f as (select a.sensor_id, a.seq, a.ts_ms, a.rk,
  (select min(b.rk) from o b where b.sensor_id = a.sensor_id and b.rk > a.rk and b.vc >= 40) as brk,
  (select min(v.rk) from o v where v.sensor_id = a.sensor_id and v.rk > a.rk and v.vc = 20) as vrk
  from o a where a.vc < 40)
"""
MATCH_FOLLOWED_BY_SQL = _FOLLOW_CTE + """
select f.sensor_id, [f.seq] as a_seqs, b.seq as b_seq, f.ts_ms as first_ts_ms, b.ts_ms as last_ts_ms
from f join o b on b.sensor_id = f.sensor_id and b.rk = f.brk
"""


def match_not_followed_by(spark: SparkSession, root: str) -> DataFrame:
    """A low reading with the first later high reading, no 20 cm reading strictly between."""
    return sq.match_followed_by(_stream(spark, root), low(), high(), veto=F.col("vc") == 20)


MATCH_NOT_FOLLOWED_BY_SQL = MATCH_FOLLOWED_BY_SQL + " where f.vrk is null or f.vrk > f.brk"


def match_followed_by_any(spark: SparkSession, root: str) -> DataFrame:
    """A low reading with every later high reading within three seconds."""
    return sq.match_followed_by_any(_stream(spark, root), low(), high(), WITHIN_MS - 1)


MATCH_FOLLOWED_BY_ANY_SQL = """
with o as (select *, row_number() over (partition by sensor_id order by ts_ms, seq) as rk from readings)
select a.sensor_id, [a.seq] as a_seqs, b.seq as b_seq, a.ts_ms as first_ts_ms, b.ts_ms as last_ts_ms
from o a join o b on a.sensor_id = b.sensor_id and b.rk > a.rk and b.ts_ms - a.ts_ms < 3000
where a.vc < 40 and b.vc >= 40
"""


def match_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of low readings within three seconds, any readings skipped."""
    return sq.match_combinations(_stream(spark, root), low(), WITHIN_MS - 1)


MATCH_COMBINATIONS_SQL = """
with o as (select *, row_number() over (partition by sensor_id order by ts_ms, seq) as rk
  from readings where vc < 40)
select a.sensor_id, [a.seq, b.seq] as a_seqs, a.ts_ms as first_ts_ms, b.ts_ms as last_ts_ms
from o a join o b on a.sensor_id = b.sensor_id and b.rk > a.rk and b.ts_ms - a.ts_ms < 3000
"""


def match_group(spark: SparkSession, root: str) -> DataFrame:
    """The group (low, then directly high) twice: each pair with the first pair after it."""
    return sq.match_group_twice(_stream(spark, root), low(), high())


MATCH_GROUP_SQL = _NEXT_CTE + """
, p as (select sensor_id, seq, ts_ms, nseq, nts from n where vc < 40 and nvc >= 40),
q as (select *, lead(seq) over w as a2, lead(nseq) over w as b2, lead(nts) over w as t2
  from p window w as (partition by sensor_id order by ts_ms, seq))
select sensor_id, [seq, a2] as a_seqs, [nseq, b2] as b_seqs, ts_ms as first_ts_ms, t2 as last_ts_ms
from q where a2 is not null
"""


def match_optional(spark: SparkSession, root: str) -> DataFrame:
    """Optionally a low reading twice, then directly a high reading."""
    return sq.match_optional_pair_then_next(_stream(spark, root), low(), high())


MATCH_OPTIONAL_SQL = _NEXT_CTE + """
, l as (select *, lead(seq) over w as a2, lead(nseq) over w as b, lead(nts) over w as bt, lead(nvc) over w as bvc
  from n where vc < 40 window w as (partition by sensor_id order by ts_ms, seq))
select sensor_id, []::bigint[] as a_seqs, seq as b_seq, ts_ms as first_ts_ms, ts_ms as last_ts_ms
from readings where vc >= 40
union all
select sensor_id, [seq, a2], b, ts_ms, bt from l where a2 is not null and bvc >= 40
"""


def match_greedy(spark: SparkSession, root: str) -> DataFrame:
    """A low reading two to three times, greedy, then directly a 30 cm reading."""
    return sq.match_greedy_loop_then(_stream(spark, root), low(), 2, 3, F.col("vc") == 30)
