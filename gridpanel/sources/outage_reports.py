"""Parse the outage report and its status code lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridpanel.functions.csv_fields import parse_text_fields
from gridpanel.schemas import OUTAGE_FIELDS
from gridpanel.sources.landing import is_top_level_report
from gridpanel.sources.multiline import join_continued_lines
from gridpanel.sources.reports import ENVELOPE_FIELDS, is_record, read_text_report

OUTAGE_REPORT = "NETWORK_OUTAGEDETAIL"
STATUS_REPORT = "NETWORK_OUTAGESTATUSCODE"


def parse_outage_reports(lines: DataFrame) -> DataFrame:
    """Parse the data records of all outage files by field position, as headers are unreliable."""
    records = join_continued_lines(lines.filter(is_top_level_report(OUTAGE_REPORT)))
    parsed = records.filter(is_record("D")).selectExpr(
        "*", f"{parse_text_fields('line_text')} AS fields"
    )
    return parsed.selectExpr(
        "file_path",
        *(
            f"try_cast(get(fields, {index}) AS {data_type}) AS {name}"
            for index, (name, data_type) in enumerate(
                OUTAGE_FIELDS.items(), start=ENVELOPE_FIELDS
            )
        ),
    )


def parse_status_codes(lines: DataFrame) -> DataFrame:
    """Parse the status report's data records as ``(outagestatuscode, status_description)``."""
    report = lines.filter(is_top_level_report(STATUS_REPORT))
    codes = read_text_report(report, ["outagestatuscode", "description"])
    return codes.withColumnRenamed("description", "status_description")
