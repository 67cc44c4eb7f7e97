import itertools
import random
import re
import unicodedata

import pytest

from feedlake.llm import quality, queries
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_base_metrics,
    documents,
    has_clashing_columns,
    generate_text,
    sample,
    add_conflicting_columns,
    split_words,
)

WORDS = generate_text(0, 40).split()

# Example of a caller-supplied blocklist.
INSULTS = (
    "asshole bastard bitch brainless clown cretin creep dimwit disgusting dumb dumbass fool "
    "garbage halfwit idiot idiotic imbecile jerk liar loser moron moronic nitwit pathetic scum "
    "scumbag stupid trash ugly useless vile worthless"
).split()

# Synthetic texts, each designed to fail exactly one quality rule.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:9]),
    "repeated_passages": " ".join(WORDS + WORDS[:10]),
    "symbols": " | ".join(WORDS),
    "repeated_lines": "\n".join(f"home\nmenu\n{word}" for word in WORDS),
    "word_length": " ".join(word * 8 for word in WORDS),
    "few_letters": " ".join(f"{word}0123456789" for word in WORDS),
    "shouting": " ".join(WORDS).upper(),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "abuse": " ".join(WORDS) + " you stupid Idiots.",
}


def collect_sorted(df):
    return sorted(rows_of(df), key=lambda row: row["doc_id"])


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "é#", "<", " ", " ", " ", "\n", "\r", "\t", "\xa0"]
    texts = EDGE_CASE_TEXTS + ["x " * count for count in range(4, 8)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(200)]
    texts += [
        generate_text(1, 100_000) + " the very same five words" * 2,
        "again " * 100_000,
    ]
    for text, row in zip(
        texts, collect_sorted(quality.ledger(documents(spark, texts))), strict=True
    ):
        assert compute_base_metrics(text).items() <= row.items()


def compute_extended_metrics(text):
    words = split_words(text)
    base_metrics = compute_base_metrics(text)
    categories = [unicodedata.category(character) for character in text or ""]
    alpha_words = re.findall(r"[^\W\d_]+", (text or "").lower())
    metrics = {
        "n_lines": sum(bool(split_words(line)) for line in (text or "").split("\n")),
        "n_letters": sum(category[0] in "LM" for category in categories),
        "n_capitals": categories.count("Lu"),
        "n_stutters": sum(a == b for a, b in itertools.pairwise(words)),
        "n_insults": sum(word in ("fool", "fools") for word in alpha_words),
    }
    n_lines, n_letters, n_capitals, n_stutters, n_insults = metrics.values()
    rule_failures = [
        len(words) < 10,
        5 * base_metrics["n_repeat_words"] > len(words),
        5 * base_metrics["n_symbols"] > len(words),
        2 * base_metrics["n_dup_lines"] > n_lines,
        not 2 * len(words) <= base_metrics["word_chars"] <= 20 * len(words),
        5 * n_letters < 2 * base_metrics["word_chars"],
        5 * n_capitals > 3 * n_letters,
        10 * n_stutters > 3 * len(words),
        n_insults > max(1, len(words) / 200),
    ]
    return metrics | {
        "failures": sum(failed << bit for bit, failed in enumerate(rule_failures))
    }


def test_extended_metrics_and_failure_bitmask_match_python_reference(spark):
    rng = random.Random(4)
    fragments = [
        "ab",
        "É",
        "XY",
        "e\u0301",
        "漢",
        "12",
        "#",
        " fool ",
        " FOOLS",
        "x" * 50,
        "\n",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + list(LOW_QUALITY_TEXTS.values())
        + [" ".join(WORDS[:10]) + "##"]
    )
    for _ in range(500):
        sampled_fragments = [*rng.sample(fragments, 4), " "]
        texts.append("".join(rng.choices(sampled_fragments, k=rng.randrange(80))))
    rows = collect_sorted(quality.ledger(documents(spark, texts), insults=["fool"]))
    for text, row in zip(texts, rows, strict=True):
        assert compute_extended_metrics(text).items() <= row.items(), text
    for bit in range(len(quality.RULES)):
        assert {row["failures"] >> bit & 1 for row in rows} == {0, 1}


def test_abuse_rule_requires_caller_supplied_blocklist(spark):
    notice = "Trash pickup moves to Friday, so please put your garbage out by seven in the morning."
    tutorial = "Garbage collection frees unused memory, and a garbage collector decides when to run."
    input_df = documents(spark, [notice, tutorial])
    assert quality.filter_by_policy(input_df).count() == 2
    assert (
        quality.filter_by_policy(input_df, policy=quality.WORD_LIST_POLICY).count() == 2
    )
    assert quality.filter_by_policy(
        input_df, policy=quality.WORD_LIST_POLICY, insults=INSULTS
    ).isEmpty()


def test_output_columns_overwrite_conflicting_input_columns(spark):
    input_df = documents(spark, ["one two"]).selectExpr(
        "text", "'x' AS N_WORDS", "'x' AS kept"
    )
    (row,) = rows_of(quality.apply_policy(quality.ledger(input_df)))
    assert (row["n_words"], row["kept"]) == (2, False) and "N_WORDS" not in row


def test_each_rule_flags_only_its_target_defect(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        " ".join(WORDS),
        generate_text(2, 40, "абвгдежзик"),
        None,
    ]
    ledger_df = quality.ledger(documents(spark, texts), insults=INSULTS)
    results = collect_sorted(quality.apply_policy(ledger_df, quality.WORD_LIST_POLICY))
    expected = [[rule] for rule in quality.RULES] + [[], [], ["too_short"]]
    assert [row["failed_rules"] for row in results] == expected
    assert [row["kept"] for row in results] == [not rules for rules in expected]


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    texts = [LOW_QUALITY_TEXTS["symbols"]] * 2 + [
        LOW_QUALITY_TEXTS["symbols"].upper(),
        " ".join(WORDS),
        "short",
    ]
    quality.ledger(documents(spark, texts)).drop("text").write.parquet(
        str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))

    assert sorted(map(tuple, quality.compute_rule_ablations(ledger_df).collect())) == [
        ("shouting", 1, 0, 0, ["symbols"]),
        ("symbols", 3, 2, 158, []),
        ("too_short", 1, 1, 1, []),
    ]
    comparison_df = quality.compare_policies(
        ledger_df, quality.BASE_POLICY, quality.CURRENT_POLICY
    )
    assert {row[:2]: row.n_rows for row in comparison_df.collect()} == {
        (True, True): 1,
        (True, False): 3,
        (False, False): 1,
    }
    with pytest.raises(ValueError, match="spelling"):
        quality.QualityPolicy(9, ("spelling",))


def test_filter_preserves_duplicates_and_columns_without_python_udf_or_shuffle(
    spark, capsys
):
    input_df = add_conflicting_columns(
        documents(spark, [" ".join(WORDS), "short", None])
    )
    input_df = input_df.withColumnRenamed("source", "n_words").withColumnRenamed(
        "lang", "failures"
    )
    filtered_df = quality.filter_by_policy(input_df.union(input_df))
    assert_same_rows(rows_of(filtered_df), rows_of(input_df.filter("doc_id = 0")) * 2)
    assert all(map(has_clashing_columns, rows_of(quality.ledger(input_df))))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Exchange", plan)


def test_empty_input_yields_empty_ledger(spark):
    ledger_df = quality.ledger(documents(spark, []))
    assert ledger_df.isEmpty()
    assert quality.compute_rule_ablations(ledger_df).isEmpty()


def test_sample_data_verdicts_match_labels(spark, tables):
    verdicts = rows_of(queries.quality_verdicts(spark, f"{tables}/sf0.01"))
    verdicts_by_id = {row["doc_id"]: row for row in verdicts}
    for document in sample(tables):
        row, expected = verdicts_by_id[document["doc_id"]], compute_base_metrics(
            document["text"]
        )
        assert expected.items() <= row.items()
        failed = (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert row["base_failed"] == failed
        assert not (failed and row["kept"])

    def compute_pass_rate(rows_by_id, **labels):
        rows = [
            rows_by_id[r["doc_id"]]
            for r in sample(tables, "labels")
            if labels.items() < r.items()
        ]
        return sum(row["kept"] for row in rows) / sum(
            not row["base_failed"] for row in rows
        )

    assert compute_pass_rate(verdicts_by_id, quality=1, toxic=0) > 0.99
    assert compute_pass_rate(verdicts_by_id, quality=0, toxic=0) < 0.05

    ledger_df = quality.ledger(
        queries.read_corpus(spark, f"{tables}/sf0.01"), insults=INSULTS
    )
    results = rows_of(quality.apply_policy(ledger_df, quality.WORD_LIST_POLICY))
    blocklist_verdicts = {
        row["doc_id"]: verdicts_by_id[row["doc_id"]] | row for row in results
    }
    assert compute_pass_rate(blocklist_verdicts, quality=1, toxic=0) > 0.99
    assert compute_pass_rate(blocklist_verdicts, quality=1, toxic=1) < 0.5
