"""Roll-ups over the parsed web-analytics report sections.

Each query picks sections by their exact header and aggregates their rows;
the section parse already clusters rows by file, and the final aggregates
are small (one row per cohort, event name or channel).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import plain_decimal
from cartwheel.sources.reports import INTEGER_PATTERN, SECTIONS_SQL, section_rows
from cartwheel.sources.tables import read_table

RETENTION_HEADER = ["Date"] + [f"Week {k}" for k in range(6)]
EVENT_HEADER = ["Event name", "Event count"]
CHANNEL_HEADER = ["Session primary channel group (Default Channel Group)", "Sessions"]


def sections_with_header(sections: DataFrame, header: list[str]) -> DataFrame:
    return sections.filter(F.col("header") == F.array(*[F.lit(h) for h in header]))


def weekly_retention(sections: DataFrame) -> DataFrame:
    """Retention cohorts in long form: one row per data row and week 0..5.

    -1 (not yet known), empty and non-numeric cells become NULL.
    """
    rows = sections_with_header(sections, RETENTION_HEADER)
    weeks = rows.select("file", "section_idx", "row_no",
                        F.get(F.col("fields"), 0).alias("cohort"),
                        F.posexplode(F.slice("fields", 2, 6)).alias("week", "cell"))
    users = F.when(F.col("cell").rlike(INTEGER_PATTERN), F.trim("cell").try_cast("long"))
    return weeks.select("file", "section_idx", "row_no", "cohort",
                        F.col("week").cast("int").alias("week"),
                        F.when(users != -1, users).alias("users"))


def report_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_retention(section_rows(read_table(spark, tables_dir, "report_lines")))


def two_column_totals(sections: DataFrame, header: list[str], label: str, measure: str) -> DataFrame:
    """Sum of the second field per first field over sections with this header."""
    rows = sections_with_header(sections, header)
    return (rows.groupBy(F.get(F.col("fields"), 0).alias(label))
                .agg(F.coalesce(F.sum(plain_decimal(F.get(F.col("fields"), 1))), F.lit(0.0))
                      .alias(measure),
                     F.count_distinct("file").alias("n_files")))


def web_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_column_totals(section_rows(read_table(spark, tables_dir, "report_lines")),
                             EVENT_HEADER, "event_name", "event_count")


def web_channel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_column_totals(section_rows(read_table(spark, tables_dir, "report_lines")),
                             CHANNEL_HEADER, "channel", "sessions")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# ---------------------------------------------------------------------------

REPORT_WEEKLY_RETENTION_SQL = SECTIONS_SQL + r"""
, r AS (
  SELECT file, section_idx, row_no, fields[1] AS cohort, unnest(range(6)) AS week,
         unnest(fields[2:7]) AS cell
  FROM sections WHERE header = ['Date', 'Week 0', 'Week 1', 'Week 2', 'Week 3', 'Week 4', 'Week 5']
)
SELECT file, section_idx, row_no, cohort, CAST(week AS INT) AS week,
       CASE WHEN regexp_matches(cell, '^\s*[+-]?[0-9]+\s*$') AND TRY_CAST(trim(cell) AS BIGINT) <> -1
            THEN TRY_CAST(trim(cell) AS BIGINT) END AS users
FROM r
"""


def _two_column_sql(header: list[str], label: str, measure: str) -> str:
    quoted = ", ".join("'" + h + "'" for h in header)
    return SECTIONS_SQL + rf"""
SELECT fields[1] AS {label},
       coalesce(sum(CASE WHEN regexp_matches(fields[2], '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
           THEN CAST(regexp_extract(fields[2], '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) END), 0)
         AS {measure},
       count(DISTINCT file) AS n_files
FROM sections WHERE header = [{quoted}]
GROUP BY fields[1]
"""


WEB_EVENT_TOTALS_SQL = _two_column_sql(EVENT_HEADER, "event_name", "event_count")
WEB_CHANNEL_SESSIONS_SQL = _two_column_sql(CHANNEL_HEADER, "channel", "sessions")
