"""Monitoring of the feeds that arrive every day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.operators.feeds import ALERTS, daily_arrivals, judge_loads
from carebook.session import fresh_path
from carebook.sources.tables import read_table

#: Each feed's table, key and time of arrival.
FEEDS = (("timecards", "entry_id", "loaded_at"), ("claim_events", "event_id", "received_at"), ("remit_messages", "msg_id", "received_at"))


def feed_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals of every feed; days with a missing, short or swollen load are also written as alerts."""
    root = fresh_path(spark, "feed_load_monitor")
    arrivals = [daily_arrivals(read_table(spark, data_dir, name), name, key, at) for name, key, at in FEEDS]
    judge_loads(reduce(DataFrame.unionByName, arrivals)).write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    report.where(F.col("status").isin(*ALERTS)).write.json(f"{root}/alerts")
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_LOAD_MONITOR_SQL = """
WITH rows AS (
    SELECT 'timecards' AS feed, entry_id AS id, CAST(loaded_at AS DATE) AS day FROM timecards
    UNION ALL SELECT 'claim_events', event_id, CAST(received_at AS DATE) FROM claim_events
    UNION ALL SELECT 'remit_messages', msg_id, CAST(received_at AS DATE) FROM remit_messages),
  firsts AS (SELECT feed, id, min(day) AS day FROM rows GROUP BY ALL),
  days AS (SELECT feed, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM rows GROUP BY feed),
  counted AS (
    SELECT feed, day, (SELECT count(*) FROM rows r WHERE r.feed = d.feed AND r.day = d.day) AS arrived,
           (SELECT count(*) FROM firsts f WHERE f.feed = d.feed AND f.day = d.day) AS fresh
    FROM days d),
  usual AS (
    SELECT c.feed, c.day, median(e.arrived) AS usual
    FROM counted c JOIN counted e ON e.feed = c.feed AND c.day - e.day IN (14, 28, 42, 56) GROUP BY ALL)
SELECT feed, day, arrived, arrived - fresh AS repeated, usual,
       CASE WHEN usual IS NULL THEN 'new' WHEN arrived = 0 AND usual > 0 THEN 'missing' WHEN arrived < usual / 2 THEN 'short'
            WHEN arrived > usual * 2 THEN 'swollen' ELSE 'ok' END AS status
FROM counted LEFT JOIN usual USING (feed, day)
"""

ORACLE_SQL = {"feed_load_monitor": FEED_LOAD_MONITOR_SQL}
