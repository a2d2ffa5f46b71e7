"""The insults and their surrounding sentences are synthetic test data."""

from random import Random

import pytest

from martwright.llm import queries
from martwright.llm.abuse import AbuseModel
from martwright.llm.lexicon import LexiconAutomaton, edit_budget
from martwright.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_abuse_model,
)
from martwright.llm.words import tokenize_alphanumeric
from tests.llm.corpus import (
    create_documents,
    edit_distance,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, data_folder

LABEL_SCHEMA = "doc_id long, toxic int"
UNTRAINED_MODEL = AbuseModel(["idiot", "moron", "worthless", "stupid"])


def score(text: str, model: AbuseModel = UNTRAINED_MODEL) -> float:
    return model.text_score(model.hit_scores(model.hits([text])[0]))


def test_automaton_nearest_term_matches_brute_force():
    rng = Random(0)

    def generate_word(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("abé", k=rng.randint(min_length, max_length)))

    terms = sorted(
        {generate_word(3, 11) for _ in range(25)}
        | {generate_word(5, 8) + "*" for _ in range(4)}
    )
    texts = [generate_word(1, 15) for _ in range(1200)] + [
        f"{x[:2]}z{x[3:]}".strip("*") for x in terms
    ]

    def compute_distance(term: str, text: str) -> int:
        prefixes = (
            [text[:n] for n in range(len(text) + 1)] if term.endswith("*") else [text]
        )
        return min(edit_distance(term.strip("*"), prefix) for prefix in prefixes)

    expected = {}
    for row_index, text in enumerate(texts):
        candidates = [
            (compute_distance(term, text), term.endswith("*"), n)
            for n, term in enumerate(terms)
        ]
        if candidates := [x for x in candidates if x[0] <= edit_budget(terms[x[2]])]:
            expected[row_index] = (min(candidates)[2], min(candidates)[0])
    words = tokenize_alphanumeric(texts)
    row_indices, term_indices, edit_distances = LexiconAutomaton(terms).match(
        words.data, words.starts, words.ends
    )
    assert dict(zip(row_indices, zip(term_indices, edit_distances))) == expected
    assert set(edit_distances) == {0, 1, 2}


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("You are an IDIOT!!", True),
        ("what a 5tup!d m0r0n", True),
        ("you stupd wortless idoot", True),
        ('The note on the door read "go home, idiot" in red.', False),
        ("> what a moron\nPlease keep it civil.", False),
        ("The word moron entered English in 1910.", False),
        ("That plan is not stupid at all.", False),
        ("This idiom is common.", False),
    ],
)
def test_context_separates_abuse_from_quotation(text, toxic):
    assert (score(text) >= THRESHOLD) == toxic


def test_learns_terms_and_benign_near_matches_ignoring_duplicated_text(spark, frame):
    clean_texts = [
        f"{generate_text(n, 40)} {'grabber' * (n % 4 == 0)}" for n in range(200)
    ]
    toxic_texts = [
        f"{generate_text(n, 20)} grobber {generate_text(-n, 20)} snarfle"
        for n in range(200, 230)
    ]
    near_duplicates = [
        f"bystander {generate_text(0, 30)} grobber snarfle {n}" for n in range(20)
    ]
    docs = create_documents(spark, clean_texts + toxic_texts + near_duplicates)
    model = train_abuse_model(
        docs, frame(LABEL_SCHEMA, *((n, int(n >= 200)) for n in range(250)))
    )
    assert (model.terms, model.innocent) == (["grobber", "snarfle"], {"grabber"})
    assert (
        score("a gr0bber and snarfel snarfl", model)
        > THRESHOLD
        > score("grabber bystander", model)
    )


def test_training_scoring_and_filtering_handle_edge_case_rows(spark, frame):
    docs = create_edge_case_documents(spark, "you idiot")
    labels_df = frame(
        LABEL_SCHEMA, (1, 0), (2, None), (None, 1), (4, 1), (4, 0), (6, 1), (99, 1)
    )
    model = train_abuse_model(
        docs, with_conflicting_columns(labels_df), known_terms=["idiot"]
    )
    predictions = to_multiset(
        score_toxicity(docs, model), "doc_id", "predicted", "score BETWEEN 0 AND 1"
    )
    assert predictions == to_multiset(
        zip([1, 2, 3, 4, 4, None, 6], [0] * 3 + [1] * 4, [True] * 7)
    )
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        docs.filter("doc_id < 4")
    )

    empty_model = train_abuse_model(docs.limit(0), labels_df)
    assert drop_toxic(docs, empty_model).count() == docs.count()
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_recall_and_precision_exceed_thresholds(spark):
    folder = data_folder("sf0.1")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(held_out_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
