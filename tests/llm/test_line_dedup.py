"""Test the suffix array and line deduplication against brute-force implementations."""

import random
from os.path import commonprefix

from fleetwatt.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from fleetwatt.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from tests.llm.support import collect_by_doc_id, documents
from tests.support import assert_same_rows, collect_tuples


def suffixes_of(sequences: list[list]) -> list[tuple[list, int, int]]:
    return [
        (ids[offset:], seq_id, offset)
        for seq_id, ids in enumerate(sequences)
        for offset in range(len(ids))
    ]


def brute_force_matches(sequences: list[list]) -> dict[tuple[int, int], int]:
    suffixes = suffixes_of(sequences)
    return {
        (seq_id, offset): max(
            (len(commonprefix([suffix, earlier])) for earlier, *_ in suffixes[:index]),
            default=0,
        )
        for index, (suffix, seq_id, offset) in enumerate(suffixes)
    }


def test_suffix_array_lcp_and_previous_matches_agree_with_brute_force(
    spark, as_if_large
):
    rng = random.Random(11)
    sequences = [rng.choices([-5, 0, 7], k=rng.randrange(1, 25)) for _ in range(20)]
    sequences += [
        [7] * 15,
        [0, 7] * 8,
        sequences[0],
        sequences[1][:14] + [3],
        [3] + sequences[2][:14],
    ]
    sorted_suffixes = sorted(suffixes_of(sequences))
    expected = [
        (rank, len(commonprefix([previous[0], current[0]])), *current[1:])
        for rank, (previous, current) in enumerate(
            zip([([],), *sorted_suffixes], sorted_suffixes), 1
        )
    ]
    suffix_df = build_suffix_array(
        spark.createDataFrame(enumerate(sequences), "sequence long, ids array<long>"),
        head=2,
    )
    assert_same_rows(suffix_df, expected)

    matches = collect_tuples(
        find_longest_previous_matches(
            spark.createDataFrame(expected, suffix_df.columns), fan_in=5
        )
    )
    expected_matches = {
        start: length
        for start, length in brute_force_matches(sequences).items()
        if length
    }
    assert {
        (seq_id, offset): length for seq_id, offset, length, _ in matches
    } == expected_matches
    assert all(source_id <= seq_id for seq_id, _, _, source_id in matches)


def test_maximal_runs_match_brute_force(spark):
    rng = random.Random(12)
    lines = ["a", "bb", "cccc", "dddddddd"]
    texts = [
        [
            rng.choice([*lines * 3, f"{rng.random()}"])
            for _ in range(rng.randrange(1, 20))
        ]
        for _ in range(30)
    ]
    texts += [texts[3], ["header", *texts[5]]]
    matches = brute_force_matches(texts)
    expected = [
        (doc_id, offset, offset + length - 1)
        for (doc_id, offset), length in matches.items()
        if matches.get((doc_id, offset - 1)) != length + 1
        and len("".join(texts[doc_id][offset:][:length])) >= 8
    ]
    runs = find_repeated_runs(documents(spark, map("\n".join, texts)), min_chars=8)
    assert_same_rows(runs.drop("source_doc_id"), expected)


def test_keeps_first_occurrence_and_removes_short_lines_only_within_longer_runs(spark):
    notice = "All rights are reserved here."
    docs = {
        7: f"own start\n  {notice}\r\n\n}}\nown end\n",
        3: f"{notice}\n}}\nfirst",
        8: "}\nsomething else",
        9: f"{notice}\n",
        10: "\n".join(["the same long line over and over"] * 12),
    }
    assert collect_by_doc_id(remove_repeated_lines(documents(spark, docs)), "text") == {
        3: docs[3],
        7: "own start\nown end\n",
        8: docs[8],
        10: "the same long line over and over",
    }
