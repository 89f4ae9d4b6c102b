"""Test URL classification and DigestArray lookups. All hosts are fictitious."""

import numpy as np
import pyarrow as pa
import pytest

from fleetwatt.llm.digest_array import NOT_FOUND, DigestArray
from fleetwatt.llm.url_filter import MAX_ARRAY_BYTES, classify_urls
from fleetwatt.session import using_settings
from tests.support import assert_same_rows, collect_tuples

RULE_COLUMNS = "host string, path string, verdict string"
RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/es/ok", "allow"),
    ("both.test", None, "allow"),
    ("both.test", "", "block"),
    (None, "/", "block"),
    ("test", "/", None),
]
LONG_HOST = "a." * 20_000 + "org"
LONG_PATH = "/" + "é" * 200_000

# Maps each URL to (host, path, matched rule, verdict, matched blocklist host).
EXPECTED_VERDICTS = {
    "https://WWW.Example.ORG/es/1?x=/es/ok": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
        None,
    ),
    "https://example.org/es/okay#top": (
        "example.org",
        "/es/okay",
        "example.org/es/ok",
        "allow",
        None,
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow", None),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow", None),
    "https://example.org?to=http://bad.test/": ("example.org", "", None, "allow", None),
    "x://both.test": ("both.test", "", "both.test", "block", None),
    "http://cdn.bad.test/a\nb": ("cdn.bad.test", "/a\nb", None, "block", "bad.test"),
    "http://bad.org/": ("bad.org", "/", "org/", "allow", "bad.org"),
    "http://É.test:80/": ("É.test:80", "/", None, "allow", None),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "org/", "allow", None),
    "bad.test/": ("", "", None, "allow", None),
    "": ("", "", None, "allow", None),
    None: ("", "", None, "allow", None),
}


@pytest.mark.parametrize(
    "max_array_bytes", [MAX_ARRAY_BYTES, 0], ids=["digest array", "join"]
)
def test_classification_uses_longest_matching_rule_then_blocklist(
    spark, max_array_bytes
):
    page_rows = [*enumerate(EXPECTED_VERDICTS), *[(None, "x://both.test")] * 2]
    pages = spark.createDataFrame(
        [(*page, 0, 0) for page in page_rows],
        "page_id long, url string, host int, keys int",
    )
    blocklist = spark.createDataFrame(
        [("bad.test",), ("BAD.test",), ("bad.org",), ("",), (None,)], "host string"
    )
    classified_df = classify_urls(
        pages, spark.createDataFrame(RULES, RULE_COLUMNS), blocklist, max_array_bytes
    )
    assert_same_rows(
        classified_df,
        [(page_id, *EXPECTED_VERDICTS[url]) for page_id, url in page_rows],
    )


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame(
        [(1, "http://example.org/es/")], "page_id long, url string"
    )
    assert collect_tuples(
        classify_urls(pages, spark.createDataFrame([], RULE_COLUMNS)), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        classify_urls(
            pages.limit(0), spark.createDataFrame(RULES, RULE_COLUMNS)
        ).collect()
        == []
    )


def test_digest_array_builds_with_more_partitions_than_shards(spark, as_if_large):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        digest_array = DigestArray.build(
            spark.createDataFrame(
                [("host", 5, 1)], "key string, digest long, value long"
            )
        )
    assert digest_array.probe(
        pa.array(["host", "other"]), np.array([5, 6])
    ).tolist() == [1, NOT_FOUND]


def test_digest_array_resolves_hash_collisions_in_every_shard(spark):
    keys = [f"höst{i}" for i in range(200)]
    digests = np.arange(200) % 7 - 3
    entries = [(keys[i], int(digests[i]), i) for i in range(0, 200, 2)]
    digest_array = DigestArray.build(
        spark.createDataFrame(entries, "key string, digest long, value long"),
        shard_entries=40,
    )
    assert len(digest_array.files) == 3
    assert digest_array.probe(pa.array(keys), digests).tolist() == [
        NOT_FOUND if i % 2 else i for i in range(200)
    ]
