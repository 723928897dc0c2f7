"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import math
import random

import pytest

from swellhouse.llm import queries
from swellhouse.llm.grammar import Symbol, Transducer
from swellhouse.llm.toxicity import (
    THRESHOLD,
    Entry,
    ToxicityModel,
    fit_toxicity,
    toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)

ABUSE = {"idiot": Entry(1.0), "blarg*": Entry(0.8), "pig": Entry(0.2, ambiguity=0.8)}
MODEL = ToxicityModel(ABUSE, {"kill": Entry(1.0), "hurt": Entry(1.0)})
LABELS_SCHEMA = "doc_id LONG, toxic INT"


@pytest.mark.parametrize(
    ("text", "scores"),
    [
        ("You are an IDIOT.", [1.0]),
        ("Some idiot left it open", [0.63]),
        ("You are not a total idiot.", [0.1]),
        ("You aren’t an idiot.", [0.1]),
        ("It is not late, you idiot!", [1.0]),
        ("The coach said, you are an idiot. You are an idiot.", [0.25, 1.0]),
        ('The sign read "Keep out. You idiot." You idiot.', [0.25, 1.0]),
        ('An open " quote\nYou idiot', [1.0]),
        ("I told you, you are an idiot.", [1.0]),
        ("She said I told you, you idiot.", [0.25]),
        ("No you idiot.", [1.0]),
        ("I don't think you are an idiot.", [0.1]),
        ("I will kill you", [1.0]),
        ("I will never hurt you", [0.1]),
        ("Kill yourself", [1.0]),
        ("Kill the process first.", [0.05]),
        ("Smoking can hurt you.", [0.25]),
        ("You blargish thing", [0.8]),
        ("You blargish blargface", [0.96]),
        ("An idiotic idea and an unblarged one", []),
    ],
)
def test_scores_depend_on_clause_context(text, scores):
    assert [clause.score for clause in next(MODEL.clauses([text]))] == pytest.approx(
        scores
    )


def test_ambiguous_word_is_flagged_only_at_high_density(spark):
    sparse, dense = (
        " ".join(f"{random_text(n, gap)} the pig." for n in range(20))
        for gap in (500, 10)
    )
    flagged_df = documents(spark, [(1, sparse), (2, dense)]).where(
        toxicity("text", MODEL).score >= THRESHOLD
    )
    assert [row.doc_id for row in flagged_df.collect()] == [2]


def test_intent_and_target_override_ambiguity_regardless_of_padding():
    model = ToxicityModel(
        {"pig": Entry(0.4, ambiguity=0.5)},
        {"die": Entry.from_counts(4.5, innocent_uses=85)},
    )
    for text, expected in {
        "You should die.": 0.9,
        "You pig.": 0.4,
        "Wo ist die Welle?": 0.05 * 0.25 * 0.05,
    }.items():
        for padded in (text, f"{random_text(1, 20_000)}. {text}"):
            assert model.score(
                next(model.clauses([padded])), len(padded)
            ) == pytest.approx(expected)


def plain_clause_score(words: list[str]) -> float:
    """Score one clause using lookback rules. Covers only the vocabulary in `test_grammar_matches_reference_rules`."""

    def get_active_cue_scope(
        cue: str, preceding: list[str], ignored: tuple[str, ...] = ()
    ) -> list[str] | None:
        tokens = [word for word in preceding if word not in ignored]
        scope = (
            tokens[len(tokens) - tokens[::-1].index(cue) :] if cue in tokens else None
        )
        return scope if scope is not None and len(scope) < 3 else None

    probabilities = []
    for i, word in enumerate(words):
        preceding = words[:i]
        if word == "idiot":
            weight = 1.0 if preceding[-1:] in (["are"], ["you"], ["idiot"]) else 0.9
        elif word == "kill":
            scope = get_active_cue_scope("will", preceding)
            weight = (
                1.0
                if not preceding or (scope is not None and "kill" not in scope)
                else 0.25
            )
        else:
            continue
        scope = get_active_cue_scope("not", preceding, ignored=("are", "idiot", "kill"))
        negated = scope is not None and scope[:1] != ["you"]
        reported = any(
            pair[1] == "said" and pair[0] != "i"
            for pair in zip(["", *preceding], preceding, strict=False)
        )
        probabilities.append(
            weight * (0.1 if negated else 1) * (0.25 if reported else 1)
        )
    target_weight = 1.0 if "you" in words else 0.7 if "idiot" in words else 0.05
    return target_weight * (
        1 - math.prod(1 - probability for probability in probabilities)
    )


def test_grammar_matches_reference_rules():
    rng = random.Random(2)
    vocabulary = [
        "idiot",
        "kill",
        "will",
        "are",
        "you",
        "not",
        "i",
        "said",
        "wave",
        "wave",
    ]
    clauses = [rng.choices(vocabulary, k=rng.randint(1, 9)) for _ in range(5000)]
    scores = [
        sum(clause.score for clause in matches)
        for matches in MODEL.clauses(list(map(" ".join, clauses)))
    ]
    assert scores == pytest.approx(list(map(plain_clause_score, clauses)))


def test_clauses_include_character_spans(spark):
    text = "Good 🌊 today. You idiot, I will hurt you"
    result = documents(spark, [(1, text)]).select(toxicity("text", MODEL)).first()[0]
    actual = [
        (text[clause.start : clause.end], clause.kind) for clause in result.clauses
    ]
    assert actual == [(" You idiot,", "insult"), (" I will hurt you", "threat")]


def test_composition_matches_running_transducers_sequentially():
    rng = random.Random(1)

    def run(
        transducer: Transducer, symbols: list[Symbol]
    ) -> tuple[list[Symbol], float]:
        state, outputs, total_weight = 0, [], 1.0
        for symbol in symbols:
            state, output, weight = transducer.arcs[state][symbol]
            outputs = [*outputs, output]
            total_weight = total_weight * weight
        return outputs, total_weight

    first, second = (
        Transducer(
            0,
            lambda *_: (rng.randrange(4), rng.choice(list(Symbol)), 0.5 + rng.random()),
        )
        for _ in range(2)
    )
    symbols = rng.choices(list(Symbol), k=50)
    intermediate, first_weight = run(first, symbols)
    outputs, second_weight = run(second, intermediate)
    assert run(first.then(second), symbols) == (
        outputs,
        pytest.approx(first_weight * second_weight),
    )


def test_learned_stem_generalizes_to_unseen_suffixes(spark):
    rows = [
        (
            n,
            random_text(n, 40)
            + (f" zorblat{'aeiou'[n % 5]}{'klm'[n % 3]}" if n % 8 == 0 else ""),
        )
        for n in range(160)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(160)] + [
        (0, 1),
        (None, 1),
        (900, 1),
        (906, None),
    ]
    df = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    model = fit_toxicity(df, spark.createDataFrame(labels, LABELS_SCHEMA))

    assert next(model.clauses(["Das Zorblatungen hier."]))[0].score >= THRESHOLD
    flagged_df = df.where(toxicity("text", model).score >= THRESHOLD)
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(range(0, 160, 8))


def test_long_text_is_not_truncated_and_empty_text_scores_zero(spark):
    df = documents(
        spark, [(1, random_text(1, 100_000) + ". You idiot"), (2, None), (3, "")]
    )
    assert sorted(df.select("doc_id", toxicity("text", MODEL).score).collect()) == [
        (1, 1.0),
        (2, 0.0),
        (3, 0.0),
    ]


def test_falls_back_to_english_lexicon_without_labels(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert next(model.clauses(["you moron"]))[0].score >= THRESHOLD
    assert documents(spark, []).select(toxicity("text", model)).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = (
        scored_df.join(labels_df, "doc_id").select("predicted", "toxic").toPandas()
    )
    true_positives = (predictions.predicted & predictions.toxic).sum()
    assert true_positives >= 0.95 * predictions.toxic.sum()
    assert true_positives >= 0.95 * predictions.predicted.sum()
