"""Test contamination detection with synthetic benchmark questions."""

import random

from fleetwatt.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import collect_by_doc_id, documents, prose

QUESTION_TEMPLATE = "{0} walks {2} {4} to the shop and gives {1} all of the apples, and then {0} walks another {3} {4} home"
ORIGINAL = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 7, "km")
SHORT_ITEM = "which planet is closest to the sun"


def benchmark(spark, *texts: str | None):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_detects_verbatim_and_template_matches(spark):
    contaminated = [
        ORIGINAL,
        ORIGINAL.upper().replace(" ", " -\n"),
        QUESTION_TEMPLATE.format("Priya", "Chen", "twelve", "1,200.5", "miles"),
        f"{SHORT_ITEM}?",
    ]
    clean = [
        QUESTION_TEMPLATE.replace("then {0}", "then Maria").format(
            "Priya", "Chen", 5, 6, "miles"
        ),
        QUESTION_TEMPLATE.format("Priya", "Priya", 5, 6, "miles"),
        " ".join(ORIGINAL.split()[:12]),
        "yes or no",
        " ".join(map(str, range(50, 80))),
    ]
    docs = documents(
        spark,
        [
            f"{prose(n, 30)} {text} {prose(-n, 30)}"
            for n, text in enumerate(contaminated + clean)
        ],
    )
    items = benchmark(
        spark,
        ORIGINAL,
        SHORT_ITEM,
        "yes or no",
        " ".join(map(str, range(20))),
        None,
        "",
        ORIGINAL,
    )
    result = find_contamination(docs, items).orderBy("doc_id").collect()
    assert [row.item_ids for row in result] == [[0], [0], [0], [1], [], [], [], [], []]
    assert result[2].n_verbatim_windows == 0 < result[2].n_template_windows
    assert set(collect_by_doc_id(drop_contaminated(docs, items), "text")) == {
        row.doc_id for row in result if not row.contaminated
    }


def test_window_counts_match_brute_force(spark, as_if_large):
    def get_windows(text: str) -> list[tuple]:
        return list(zip(*(text.split()[shift:] for shift in range(6))))

    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["ba", "do", "fi"], k=rng.randrange(30)))
        for _ in range(206)
    ]
    benchmark_windows = {window for item in texts[:6] for window in get_windows(item)}
    result = find_contamination(
        documents(spark, texts[6:]), benchmark(spark, *texts[:6]), MatchConfig(window=6)
    )
    expected = {
        n: sum(window in benchmark_windows for window in get_windows(text))
        for n, text in enumerate(texts[6:])
    }
    assert collect_by_doc_id(result, "n_verbatim_windows") == expected
    assert 20 < sum(map(bool, expected.values())) < 180
