from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scour.jobs import streams, uploads
from scour.sources import csv_lines
from tests.oracle import duck


def split_record(text):
    """Plain-Python field splitter: commas outside a wholly quoted field."""
    fields, i, n = [], 0, len(text)
    if text == "":
        return []
    while True:
        if i < n and text[i] == '"':
            j = i + 1
            buf = []
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    buf.append(text[j])
                    j += 1
            if j < n and (j + 1 == n or text[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = text.find(",", i)
                k = n if k < 0 else k
                fields.append(text[i:k])
                i = k
        else:
            k = text.find(",", i)
            k = n if k < 0 else k
            fields.append(text[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return fields


def brute_force_cells(rows):
    by_file = defaultdict(list)
    for fid, no, line in rows:
        by_file[fid].append((no, line))
    out = []
    for fid, lines in by_file.items():
        lines.sort()
        recs, cur, start = [], None, None
        for no, line in lines:
            t = line[:-1] if line.endswith("\r") else line
            if no == 1 and t.startswith("﻿"):
                t = t[1:]
            if cur is None:
                cur, start = t, no
            else:
                cur = cur + "\n" + t
            if cur.count('"') % 2 == 0:
                recs.append((start, cur))
                cur = None
        if cur is not None:
            recs.append((start, cur))
        header = [r for r in recs if r[0] == 1]
        if not header:
            continue
        names, seen = [], Counter()
        for i, h in enumerate(split_record(header[0][1])):
            h = h if h != "" else f"Unnamed: {i}"
            k = seen[h]
            seen[h] += 1
            names.append(h if k == 0 else f"{h}.{k}")
        row_no = 0
        for start, text in recs:
            if start == 1:
                continue
            fields = split_record(text)
            if not fields or len(fields) > len(names):
                continue
            row_no += 1
            for pos, name in enumerate(names, start=1):
                out.append((fid, row_no, start, pos, name, fields[pos - 1] if pos <= len(fields) else None))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_lenient_parse_matches_brute_force(spark, data_dir):
    rows = duck(data_dir).sql("SELECT file_id, line_no, line FROM upload_lines").fetchall()
    want = Counter(brute_force_cells(rows))
    got = Counter(tuple(r) for r in uploads.parse_upload_lenient(spark, data_dir).collect())
    assert got == want


def test_made_up_lines(spark):
    # Made-up CSV lines covering a byte-order mark, carriage returns, blank and
    # repeated headers, a quoted field with a comma and a line break, doubled
    # quotes, a blank record, short, long and comma-ended records.
    rows = [
        (1, 1, "﻿a,,a,b\r"), (1, 2, '1,"x,y",3,4\r'), (1, 3, '5,"multi\nline ""q""",7,8'),
        (1, 5, ""), (1, 6, "9,10"), (1, 7, "1,2,3,4,5"), (1, 8, "1,2,3,4,"), (1, 9, " x ,y,z,w"), (2, 1, "h"),
    ]
    lines = spark.createDataFrame(rows, csv_lines.LINES_SCHEMA)
    got = Counter(tuple(r) for r in csv_lines.parse_lenient(lines).collect())
    assert got == Counter(brute_force_cells(rows))
    q = {(r.line_no, r.reason, r.fields) for r in csv_lines.quarantine(lines).collect()}
    assert q == {(5, "blank", 0), (6, "too_few_fields", 2), (7, "too_many_fields", 5), (8, "too_many_fields", 5)}
    strict = {r.file_id: (r.status, r.bad_line_no, r.data_rows) for r in csv_lines.strict_check(lines).collect()}
    assert strict == {1: ("error", 7, None), 2: ("ok", None, 0)}


def test_null_tokens_and_types(spark, data_dir):
    cells = uploads.normalize_upload_null_tokens(spark, data_dir)
    assert cells.where(F.col("value").isin("NA", "null", "#N/A", "")).count() == 0
    once = cells
    twice = uploads.null_token_cells(once)
    assert once.exceptAll(twice).count() == 0
    types = uploads.infer_upload_column_types(spark, data_dir)
    assert types.where(~F.col("spark_type").isin("long", "double", "boolean", "string")).count() == 0


def test_summary_and_scorecards_agree(spark, data_dir):
    summary = {r.file_id: r for r in uploads.upload_statistics_summary(spark, data_dir).collect()}
    cards = {r.file_id: r for r in uploads.dataset_scorecards(spark, data_dir).collect()}
    assert summary.keys() == cards.keys()
    for fid, s in summary.items():
        assert s.total_cells == s.rows * s.columns
        assert cards[fid].quality_score == s.quality_score
        assert s.numeric_column_count + s.text_column_count == s.columns


def test_stream_ingest_equals_batch_parse(spark, data_dir):
    streamed = streams.stream_upload_ingest(spark, data_dir)
    batch = csv_lines.parse_lenient(uploads.upload_lines(spark, data_dir))
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
