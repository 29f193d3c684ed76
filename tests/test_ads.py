"""Ads chain: CSV export parsing against Python's csv module, sinks and re-runs."""

import csv
import re
import io

from pyspark.sql import functions as F

from dayloom.operators.ads import export_rows
from dayloom.plans.warehouse import Warehouse
from dayloom.session import new_work_dir
from dayloom.sources import landed
from dayloom.sources.schemas import EXPORT_LINES, STAGING_COLUMNS

# Export lines made up for the test: reordered columns, an extra column, quoted commas
# and quotes, an en dash, blank cells, a short line and an ad name over three lines.
FILES = {
    "a.csv": [
        'Reporting starts,Reporting ends,Ad name,Extra,Age,Gender,Amount spent (USD),Impressions,Reach,Mobile app installs',
        '2025-03-06,2025-03-06,Promo - iOS - Spring v0,x,18-24,male,4.37,475,380,0',
        '2025-03-06,2025-03-06,"Promo - Android - Guild, ""wars"" v1",y,25-34,female,3.75,489,391,',
        '2025-03-07,2025-03-07,Promo – iOS – Pet rescue,,65+,unknown,,12,10,2',
        '2025-03-07,2025-03-07,Promo - 安卓 - v3',
    ],
    "b.csv": [
        'Ad name,Age,Gender,Reporting starts,Reporting ends,Amount spent (USD),Impressions,Reach,Mobile app installs',
        'Promo - GP - Boss v9,35-44,male,2025-03-08,2025-03-08,1.00,10,9,1',
        '"Promo - iOS - Winter,',
        '',
        'second ""wave""",18-24,female,2025-03-09,2025-03-09,2.50,20,19,3',
        'Promo - GP - Boss v10,35-44,male,2025-03-09,2025-03-09,1.50,11,9,',
    ],
}


def _lines(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, EXPORT_LINES)


def _brute_force():
    out = []
    for lines in FILES.values():
        reader = csv.reader(io.StringIO("\n".join(lines)))
        header = next(reader)
        for fields in reader:
            cell = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}

            def get(name):
                v = cell.get(name)
                return None if v in ("", None) else v

            name = get("Ad name")
            os_word = None
            if name and "- " in name:
                m = re.search(r"- (\w+)", name)
                os_word = m.group(1).lower() if m else None
            out.append(
                (
                    get("Reporting starts"), name, name, os_word, get("Age"), get("Gender"),
                    get("Reporting starts"), get("Reporting ends"), get("Amount spent (USD)"),
                    get("Impressions"), get("Reach"), "", get("Mobile app installs"),
                )
            )
    return sorted(out, key=str)


def test_export_rows_match_python_csv(spark):
    got = sorted(map(tuple, export_rows(_lines(spark)).select(*STAGING_COLUMNS).collect()), key=str)
    assert got == _brute_force()


def test_export_files_read_as_csv_match_line_parsing(spark, tmp_path):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    from dayloom.operators.ads import export_file_rows
    from dayloom.sources.landed import read_export_csv

    got = []
    for name in FILES:
        got += [tuple(r) for r in export_file_rows(read_export_csv(spark, str(tmp_path / name), [""])).collect()]
    assert sorted(got, key=str) == _brute_force()


def _files_from_table(spark, tables_dir):
    files = {}
    for r in landed.ad_export_lines(spark, tables_dir).collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    return {f: [line for _, line in sorted(rows)] for f, rows in files.items()}


def test_daily_run_stops_after_a_failing_job(spark, tables_small):
    import pytest

    from dayloom.plans.daily import DailyInputs, run_daily

    # An insight row with a non-numeric metric, made up for the test: the fact job must fail.
    ins = landed.ad_insights(spark, tables_small).where(F.col("date_start") == "2025-03-01")
    bad = ins.withColumn("spend", F.lit("12,5"))
    lst = landed.ad_list(spark, tables_small)
    wh = Warehouse(spark, new_work_dir(spark, "daily-fail"))
    inputs = DailyInputs(
        ad_insights=bad,
        ad_list=lst.union(ins.select("ad_name", "ad_id", F.lit("1d_click").alias("attribution_setting"))),
        register_log=landed.register_log(spark, tables_small),
        login_log=landed.login_log(spark, tables_small),
        previous_snapshot=landed.user_reg_prev(spark, tables_small),
        previous_bitmaps=landed.user_bitmap_prev(spark, tables_small),
    )
    with pytest.raises(Exception):
        run_daily(wh, inputs, "20250301")
    assert not wh.snapshot.exists() and not wh.bitmap.exists()
