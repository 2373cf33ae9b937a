import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from placelink.llm import jobs, line_templates
from placelink.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    generate_text,
    with_extra_columns,
)
from tests.support import rows, session_setting, task_totals


def brute_force_template_removal(docs, tree=TemplateTree()):
    def tokenize(line):
        return tuple(re.findall(r"[^\x20\x09-\x0D]+", line))

    def is_field(token):
        return re.search(r"[0-9]|\w@\w|://", token, re.ASCII)

    def leaf_key(line):
        return len(line), *(
            "<*>" if is_field(token) else token for token in line[: tree.leading_tokens]
        )

    lines_by_text = {
        text: set(filter(None, map(tokenize, text.split("\n"))))
        for text in docs.values()
    }
    support = Counter(
        (leaf_key(line), *pos_token)
        for lines in lines_by_text.values()
        for line in lines
        for pos_token in enumerate(line)
    )

    frequent_tokens = {
        key
        for key, count in support.items()
        if count >= tree.min_documents and not is_field(key[2])
    }
    cardinality = Counter(key[:2] for key in frequent_tokens)

    def generate_templates(line):
        frequent_positions = [
            i
            for i, token in enumerate(line)
            if (leaf_key(line), i, token) in frequent_tokens
        ]
        n_fields = sum(1 for token in line if is_field(token))
        for score in (
            lambda i: support[leaf_key(line), i, line[i]],
            lambda i: -cardinality[leaf_key(line), i],
            lambda i: 0,
        ):
            thresholds = sorted(set(map(score, frequent_positions)), reverse=True)
            candidates = (
                {i for i in frequent_positions if score(i) >= threshold}
                for threshold in thresholds
            )
            constant_positions = next(
                (
                    c
                    for c in candidates
                    if len(c) + n_fields >= tree.min_similarity * len(line)
                ),
                None,
            )
            yield (
                tuple(
                    token if i in constant_positions else "<*>"
                    for i, token in enumerate(line)
                )
                if constant_positions
                else line
            )

    def find_owner(line):
        return next(
            (
                owners[template]
                for template in generate_templates(tokenize(line))
                if template in owners
            ),
            None,
        )

    ids_by_template = defaultdict(set)
    ids_by_line = defaultdict(set)
    for doc_id, text in docs.items():
        for line in lines_by_text[text]:
            for template in generate_templates(line):
                ids_by_template[template].add(doc_id)
            ids_by_line[line].add(doc_id)
    owners = {
        key: docs[min(ids)]
        for key, ids in ids_by_template.items()
        if len({docs[n] for n in ids}) >= tree.min_documents
    }
    passage_owners = {
        line: docs[min(ids)]
        for line, ids in ids_by_line.items()
        if len(line) >= tree.passage_tokens
    }
    for doc_id, text in docs.items():
        lines = [(line, find_owner(line)) for line in text.split("\n")]
        is_original = 2 * sum(
            len(line) for line, owner in lines if owner == text
        ) > len(text)
        deduped = [
            (line, owner)
            for line, owner in lines
            if owner or passage_owners.get(tokenize(line), text) == text
        ]
        retained_lines = [
            line
            for line, owner in deduped
            if owner is None or (is_original and owner == text)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


def test_replaces_variable_fields_with_wildcards(docs_of):
    # Synthetic page footers.
    def make_page(n):
        return f"Page {n} of 9\n{generate_text(n, 30)}\n\nPosted by {generate_text(-n, 1)} on 2024-01-0{n}\n{generate_text(n + 50, 30)}"

    docs = docs_of([make_page(n) for n in range(1, 7)])
    templates = (
        find_recurring_lines(docs)
        .select("line_no", "template", "n_documents")
        .distinct()
    )
    assert rows(templates) == [
        (1, "Page <*> of <*>", 6),
        (4, "Posted by <*> on <*>", 6),
    ]
    bodies = [
        (n - 1, f"{generate_text(n, 30)}\n\n{generate_text(n + 50, 30)}", 2)
        for n in range(1, 7)
    ]
    assert rows(drop_recurring_lines(docs)) == bodies


def make_pages_with_bylines(spark, count):
    """Generate synthetic pages with a one-word body and a footer naming one of 1,000 authors and one of 1,000 topics."""

    def to_word(number):
        return F.translate(number.cast("string"), "0123456789", "abcdefghij")

    author, topic = (
        to_word(F.pmod(F.xxhash64("id", F.lit(field)), F.lit(1000)))
        for field in ("author", "topic")
    )
    body = F.rpad(to_word(F.col("id")), 80, "z")
    text = F.format_string(
        "%s\nPosted by %s in the %s section of our site", body, author, topic
    )
    return spark.range(count).select(F.col("id").alias("doc_id"), text.alias("text"))


def assert_only_first_lines_stay(docs):
    cleaned = drop_recurring_lines(
        docs.withColumn("body", F.substring_index("text", "\n", 1))
    )
    assert cleaned.filter("text = body AND n_lines_dropped = 1").count() == docs.count()


@pytest.mark.parametrize("count", [1000, 100_000])
def test_detects_alphabetic_variable_fields_at_any_leaf_size(spark, count):
    assert_only_first_lines_stay(make_pages_with_bylines(spark, count))


def test_detects_rare_templates_sharing_leaf_with_frequent_template(spark, docs_of):
    # Synthetic footers. The first has the same authors at the same token position as the frequent template.
    footers = [
        f"Posted by b{letter} with kind permission from its rights holder"
        for letter in "abcde"
    ]
    footers += [
        f"Posted by staff on day {day} after a careful look" for day in range(5)
    ]
    rare_docs = docs_of(
        [
            (-n, f"{generate_text(n, 20)}\n{footer}")
            for n, footer in enumerate(footers, 1)
        ]
    )
    assert_only_first_lines_stay(
        make_pages_with_bylines(spark, 20_000).union(rare_docs)
    )


def test_preserves_prose_with_common_prefix_and_infrequent_lines(docs_of):
    texts = [f"It was {generate_text(n, 6)}" for n in range(20)]
    texts += [f"{generate_text(n, 9)}\nrare footer\nrare footer" for n in range(4)]
    assert rows(drop_recurring_lines(docs_of(texts))) == rows(
        (n, text, 0) for n, text in enumerate(texts)
    )


def test_deduplicates_infrequent_passages_keeping_first_occurrence(docs_of):
    docs, expected = [], []
    for length, n_docs in product((4, 5, 24, 60), (2, 3, 4)):
        passage = generate_text((length, n_docs), length)
        for i in range(n_docs):
            doc_id = len(docs)
            body = generate_text(len(docs), 200)
            text = body + "\n" + passage.replace(" ", " " * (i + 1))
            docs.append((doc_id, text))
            expected.append(
                (doc_id, body, 1) if i and length >= 5 else (doc_id, text, 0)
            )
    assert rows(drop_recurring_lines(docs_of(docs[::-1]))) == rows(expected)


def test_preserves_exact_duplicates_and_first_near_duplicate(docs_of):
    exact = generate_text("exact", 40)
    near = generate_text("near", 40)
    docs = [
        *((n, exact) for n in range(10)),
        *((n, f"{near}\n{generate_text(n, 3)}") for n in range(10, 20)),
    ]
    docs.insert(0, (99, docs[10][1]))
    expected = [
        *((*doc, 0) for doc in docs[:12]),
        *((n, generate_text(n, 3), 1) for n in range(11, 20)),
    ]
    assert rows(drop_recurring_lines(docs_of(docs))) == rows(expected)


@pytest.mark.parametrize(
    "tree",
    [
        TemplateTree(),
        TemplateTree(leading_tokens=1, min_similarity=0.5, min_documents=3),
    ],
)
def test_matches_brute_force_on_large_leaves(spark, docs_of, tree):
    rng = random.Random(0)

    def make_line():
        choices = [
            "a",
            "b",
            "c",
            str(rng.randint(0, 30)),
            "x@y",
            generate_text(rng.random(), 1),
        ]
        return rng.choice([" ", " ", " \t"]).join(
            rng.choices(choices, [8, 3, 1, 2, 1, 2], k=rng.randint(0, 7))
        )

    docs = {
        n: "\n".join(make_line() for _ in range(rng.randint(1, 8))) for n in range(400)
    }
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert rows(drop_recurring_lines(docs_of(docs.items()), tree)) == rows(
            brute_force_template_removal(docs, tree)
        )


def test_does_not_shuffle_rare_tokens_in_prose_with_common_prefix(spark, docs_of):
    texts = [f"It was {generate_text(n, 300)}" for n in range(100)]
    with task_totals(spark) as metrics:
        cleaned = rows(drop_recurring_lines(docs_of(texts)))
    assert cleaned == rows((n, text, 0) for n, text in enumerate(texts))
    assert 0 < metrics["shuffled_rows"] < 100 * 300 / 5


def test_matches_brute_force_with_split_leaves_and_saturated_prefilter(
    docs_of, monkeypatch
):
    monkeypatch.setattr(line_templates, "_PART_CHARS", 100)
    monkeypatch.setattr(line_templates, "sift", lambda x, *_: x)
    rng = random.Random(0)

    def make_line():
        return " ".join(
            rng.choices(
                ["a", "b", "7", generate_text(rng.random(), 1)],
                [8, 3, 2, 2],
                k=rng.randint(1, 7),
            )
        )

    docs = {n: "\n".join(make_line() for _ in range(4)) for n in range(200)}
    assert rows(drop_recurring_lines(docs_of(docs.items()))) == rows(
        brute_force_template_removal(docs)
    )


def test_retains_checkpoints_only_for_dropped_line_numbers(docs_of, scratch_labels):
    cleaned = drop_recurring_lines(
        docs_of([f"{generate_text(n, 9)}\nthe footer" for n in range(5)])
    )
    assert scratch_labels() == ["drops", "findings"]
    assert rows(cleaned) == [(n, generate_text(n, 9), 1) for n in range(5)]


def test_job_matches_brute_force(spark, sample_dir, sample_docs):
    expected = rows(
        brute_force_template_removal(
            dict(sample_docs.select("doc_id", "text").collect())
        )
    )
    assert rows(jobs.texts_without_boilerplate(spark, sample_dir)) == expected
    assert sum(n_dropped for _, _, n_dropped in expected) > 100


def test_handles_edge_case_rows(docs_of):
    long_text = "\n".join(generate_text(n, 5) for n in range(10_000))
    bodies = [
        (None, generate_text(0, 9)),
        (1, generate_text(1, 9)),
        (1, generate_text(1, 9)),
        (1, generate_text(2, 9)),
        (2, generate_text(3, 9)),
        (3, long_text),
    ]
    docs = docs_of(
        [
            *((n, f"{body}\nthe footer") for n, body in bodies),
            (4, None),
            (5, ""),
            (6, "\n \n"),
        ]
    )
    cleaned = drop_recurring_lines(
        with_extra_columns(docs, "n_lines_dropped", "line", "owned")
    )
    expected = [
        *((*body, 1) for body in bodies),
        (4, None, 0),
        (5, "", 0),
        (6, "\n \n", 0),
    ]
    assert rows(cleaned.select("doc_id", "text", "n_lines_dropped")) == rows(expected)
    assert_extra_columns_preserved(cleaned)
    assert_no_python_udfs(cleaned)
    assert drop_recurring_lines(docs_of([])).count() == 0
