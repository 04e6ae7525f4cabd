"""Shared fixtures: one local Spark session, and bucket widths small enough to test carries."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from tidewater.operators import scan


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_buckets(monkeypatch):
    """Bucket widths small enough that every key spans many buckets, so carries
    across bucket edges are exercised."""
    monkeypatch.setattr(scan.WIDTHS, "seq", 2_000)
    monkeypatch.setattr(scan.WIDTHS, "log", 2_000)
    monkeypatch.setattr(scan.WIDTHS, "time_ms", 20_000)
    monkeypatch.setattr(scan.WIDTHS, "time_s", 60)
    yield scan.WIDTHS
