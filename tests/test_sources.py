"""File readers for the text formats (CSV, double-pipe lines, JSON lines, word lists), on small made-up files."""

from __future__ import annotations

import datetime as dt
import json
import os


from moodcast.sinks.text import tuple_lines, write_csv, write_text
from moodcast.sources.daily_series import read_daily_series
from moodcast.sources.feed import read_post_json
from moodcast.sources.lines import parse_raw_lines, parse_scored_lines, read_lines
from moodcast.sources.market import market_day_rows, read_market_csv
from moodcast.sources.word_lists import Lexicon, clean_word_lists, read_word_list_file


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_market_csv_with_trailing_commas(spark, scratch_dir):
    # Made-up market rows in the daily CSV layout, each ending in a comma.
    path = write(f"{scratch_dir}/market.csv",
                 "2024/01/02,1500000.5,2100.0,9000000.0,101.25,64000.0,12.5,0.75,\n"
                 "2024-01-03,1.0,2.0,3.0,,5.0,6.0,7.0,\n"
                 "bad-date,1,2,3,4,5,6,7,\n")
    rows = market_day_rows(read_market_csv(spark, path, "BTC")).collect()
    assert len(rows) == 3
    good = sorted((r for r in rows if not r["corrupt"]), key=lambda r: r["date"])
    assert [r["date"] for r in good] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert good[0]["price"] == 101.25 and good[0]["fees"] == 0.75
    assert good[1]["price"] is None
    bad = [r for r in rows if r["corrupt"]]
    assert len(bad) == 1 and bad[0]["date"] is None and bad[0]["price"] == 4.0


def test_double_pipe_text_files(spark, scratch_dir):
    # Made-up labelled and raw lines, with a delimiter inside the text and bad rows.
    scored = write(f"{scratch_dir}/scored.txt",
                   "2024-01-02T09:30:00||Bitcoin looks good||0.25\n"
                   "2024-01-02T10:00:00||a || b||x\n"
                   "only two||fields\n")
    raw = write(f"{scratch_dir}/raw.txt", "amy||Bitcoin looks good||2024-01-02T09:30:00\n||no user||2024-01-02\n")
    s = parse_scored_lines(read_lines(spark, scored)).orderBy("line_no").collect()
    assert [r["good"] for r in s] == [True, False, False]
    assert s[0]["score"] == 0.25 and s[0]["date"] == dt.date(2024, 1, 2)
    assert s[1]["text"] == "a || b"
    r = parse_raw_lines(read_lines(spark, raw)).orderBy("line_no").collect()
    assert (r[0]["user"], r[0]["corrupt"]) == ("amy", False)
    assert (r[1]["user"], r[1]["corrupt"]) == ("", True)


def test_feed_json_lines(spark, scratch_dir):
    # A made-up feed event with nested author fields and an escaped quote.
    event = {"created_at": "Tue Jan 02 09:30:00 +0000 2024", "text": 'say "hi"', "id": 1, "lang": "en",
             "user": {"id": 7, "id_str": "7", "name": "amy", "location": None, "followers_count": 12},
             "received_at": "2024-01-02T09:30:01.123456Z"}
    path = write(f"{scratch_dir}/feed/events.json", json.dumps(event) + "\n")
    row = read_post_json(spark, os.path.dirname(path)).first()
    assert row["text"] == 'say "hi"' and row["user"]["followers_count"] == 12


def test_word_list_files_and_cleaning(spark, scratch_dir):
    # Made-up word lists with blanks, case variants, repeats and an empty line.
    pos = write(f"{scratch_dir}/pos.txt", "Good\n good \n\t\ngreat\n")
    neg = write(f"{scratch_dir}/neg.txt", "bad\nGOOD\n")
    lists = read_word_list_file(spark, pos, "positive").unionByName(read_word_list_file(spark, neg, "negative"))
    lex = Lexicon(clean_word_lists(lists))
    assert lex.positive == ["good", "great"]
    assert lex.negative == ["bad", "good"]
    assert lex.stop == []


def test_tuple_lines_and_daily_series_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 0.25, 1.5), (dt.date(2024, 1, 3), -0.5, None)], "date date, score double, price_diff double"
    )
    assert [r[0] for r in tuple_lines(df).orderBy("value").collect()] == ["(2024-01-02,0.25,1.5)", "(2024-01-03,-0.5,null)"]
    write_text(df, f"{scratch_dir}/lines")
    assert spark.read.text(f"{scratch_dir}/lines").count() == 2
    write_csv(df.orderBy("date"), f"{scratch_dir}/series", single_file=True)
    assert len([f for f in os.listdir(f"{scratch_dir}/series") if f.endswith(".csv")]) == 1
    back = read_daily_series(spark, f"{scratch_dir}/series").orderBy("date").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("date").collect()]
    # Made-up text with a line break, a carriage return and a backslash.
    texty = spark.createDataFrame([("a\nb\r\\c",)], "t string")
    assert tuple_lines(texty).first()[0] == "(a\\nb\\r\\\\c)"
    write_text(texty, f"{scratch_dir}/one_line")
    assert spark.read.text(f"{scratch_dir}/one_line").count() == 1
    nested = spark.createDataFrame([(1, [("a", 0.5)])], "k int, posts array<struct<text:string,score:double>>")
    assert tuple_lines(nested).first()[0] == '(1,[{"text":"a","score":0.5}])'
