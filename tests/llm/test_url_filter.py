import random
import re

import duckdb
import pyarrow as pa

from orderbarn.llm.__main__ import main
from orderbarn.llm.queries_sql import URL_VERDICTS
from orderbarn.llm.url_filter import judge_urls
from tests.llm.support import make_df, random_concatenations
from tests.support import assert_same_rows, collect_by_key, rows

RULE_SCHEMA = dict.fromkeys(("verdict", "host", "path"), pa.string())
PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string()}


def reference_verdict(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def test_verdicts_match_brute_force(spark):
    rng = random.Random(4)
    hosts = ["a", "b", "a.b", "b.a", "a.a.b", "É.b"]
    paths = ["", "/", "/a", "/a/", "/🍅", "/b/a", "b"]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(25)
    ]
    suffixes = random_concatenations(
        rng, [*"aAbÉé./?#\n🍅", "a.", ".b", "/a", ":80", "://"], 3000, 7
    )
    urls = [None, "", "a.b/a", "://", *(f"http://{suffix}" for suffix in suffixes)]
    urls.append("x://" + "a." * 50_000 + "b" + "/a" * 50_000)
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/a/a"),
        ("maybe", "b", "/a/a"),
    ]
    verdicts_df = judge_urls(
        make_df(spark, PAGE_SCHEMA, enumerate(urls)),
        make_df(spark, RULE_SCHEMA, rules + invalid_rules),
        default="block",
    )
    assert collect_by_key(verdicts_df.drop("url")) == {
        page_id: reference_verdict(url, rules, "block")
        for page_id, url in enumerate(urls)
    }


def test_hash_prefix_collision_does_not_match_rule(spark):
    # The SHA-256 digests of these two hosts' expressions start with the same four bytes.
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(1, "http://h4533.example/"), (2, "http://h45698.example/")],
    )
    verdicts_df = judge_urls(
        pages_df, make_df(spark, RULE_SCHEMA, [("block", "h4533.example", "/")])
    )
    assert collect_by_key(verdicts_df, "page_id", "verdict") == {1: "block", 2: "allow"}


def test_default_verdict_applies_without_rules(spark):
    verdicts_df = judge_urls(
        make_df(spark, PAGE_SCHEMA, [(1, "http://a/")]), make_df(spark, RULE_SCHEMA, [])
    )
    assert rows(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_cli_output_matches_sql_on_full_table(spark, folder, tmp_path):
    main(["urls", "--tables", folder, "--output", f"{tmp_path}/verdicts"], spark)
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{folder}/pages.parquet'")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/verdicts"),
        connection.sql(URL_VERDICTS).fetchall(),
    )
