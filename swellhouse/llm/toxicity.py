"""Toxicity scoring based on clauses matched by a grammar of insults and threats.

The grammar evaluates each word in context. Abusive words and stems are learned from labelled
documents in any language, extending a small English seed lexicon.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    ln,
    lower,
    regexp_extract_all,
    replace,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from swellhouse.llm.arrays import iter_text_chunks
from swellhouse.llm.corpus import sanitize_text, settle
from swellhouse.llm.grammar import (
    Clause,
    Entry,
    Symbol,
    AttackWeights,
    build_attack_grammar,
    match_clauses,
)
from swellhouse.operators.frames import with_columns, join_lookup
from swellhouse.operators.keyed import get_first_per_key, get_top_n_per_key

THRESHOLD = 0.3
TYPICAL_CHARS = 3000

# English cue words, grouped by grammar symbol.
ENGLISH_CUES = {
    Symbol.INTENT: "will shall gonna going should must deserve deserves hope want go i'll we'll",
    Symbol.EMPHASIS: "is are was were a an so such what very really total totally complete utter absolute",
    Symbol.PERSON: "you your you're yourself yourselves u he he's him she she's her they they're them people",
    Symbol.NEGATOR: "not no never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't wouldn't",
    Symbol.SPEAKER: "i i've we we've",
    Symbol.REPORTER: "said says told wrote writes called claimed shouted yelled quoted reported according",
    Symbol.CLAUSE_END: "but because although however whereas",
}

# Seed lexicon of common English insults and violent verbs. Labelled data can outweigh their toxic prior.
ENGLISH_ABUSE = (
    "asshole bastard bitch cretin dimwit dumbass fool halfwit idiot idiots imbecile jerk loser losers "
    "moron morons scum scumbag stupid"
).split()
ENGLISH_VIOLENCE = (
    "beat burn choke die hurt kill murder punch shoot stab strangle torture".split()
)

_PUNCTUATION = {
    Symbol.QUOTE: '"“”„«»',
    Symbol.CLAUSE_END: ",;:",
    Symbol.SENTENCE_END: ".!?",
    Symbol.LINE_END: "\n",
}
_WORD = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
_TOKEN = regex.compile(f"{_WORD}|[{''.join(_PUNCTUATION.values())}]")

_STEM_LENGTHS = range(4, 11)
_PRIOR_WEIGHT = 4.5
_VOTES_PER_EXAMPLE = 3

_CLAUSE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "score": pa.float64()}
)
_PREDICTION_TYPE = pa.struct({"score": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)})


class ToxicityModel:
    """A toxicity scorer that combines a lexicon with a clause grammar.

    The keys of `abuse` and `violence` are lowercase words, or stems of 4 to 10 letters followed by `*`.
    Words in `cues` are never classified as abuse or violence.
    """

    def __init__(
        self,
        abuse: Mapping[str, Entry],
        violence: Mapping[str, Entry],
        typical_chars: float = TYPICAL_CHARS,
        cues: Mapping[Symbol, str] = ENGLISH_CUES,
        weights: AttackWeights = AttackWeights(),
    ):
        self.abuse = dict(abuse)
        self.violence = dict(violence)
        self.typical_chars = typical_chars
        self._cues = {
            word: symbol for symbol, words in cues.items() for word in words.split()
        }
        self._cues |= {
            char: symbol for symbol, chars in _PUNCTUATION.items() for char in chars
        }
        self._grammar = build_attack_grammar(weights)
        self._triggers = ahocorasick.Automaton()
        for entry in (*abuse, *violence):
            self._triggers.add_word(entry.removesuffix("*"), entry)
        self._triggers.make_automaton()

    def _classify(self, token: str) -> tuple[Symbol, Entry | None]:
        word = token.lower()
        if word in self._cues:
            return self._cues[word], None
        entries = [
            word,
            *(
                f"{word[:length]}*"
                for length in reversed(_STEM_LENGTHS)
                if length <= len(word)
            ),
        ]
        for symbol, lexicon in (
            (Symbol.VIOLENCE, self.violence),
            (Symbol.ABUSE, self.abuse),
        ):
            for entry in entries:
                if entry in lexicon:
                    return symbol, lexicon[entry]
        return Symbol.WORD, None

    def _tokens(
        self, text: str, classify: Callable
    ) -> Iterator[tuple[Symbol, Entry | None, int]]:
        for token in _TOKEN.finditer(text):
            yield *classify(token[0]), token.end()
        yield Symbol.LINE_END, None, len(text)

    def clauses(self, texts: list[str]) -> Iterator[list[Clause]]:
        """Yield the matched clauses of each text. Texts without a lexicon entry cannot match and are not parsed."""
        classify = cache(self._classify)
        for text in (text.replace("’", "'") for text in texts):
            has_trigger = self._triggers and any(self._triggers.iter(text.lower()))
            yield (
                list(match_clauses(self._grammar, self._tokens(text, classify)))
                if has_trigger
                else []
            )

    def score(self, clauses: list[Clause], n_chars: int) -> float:
        """Return the probability that at least one clause in a text of `n_chars` characters is a real attack.

        The highest-scoring clause keeps its full weight regardless of text length. Benign uses of ambiguous words
        increase with length, so the remaining clauses that rely on such words are down-weighted in long texts.
        """
        excess_ratio = max(n_chars / self.typical_chars - 1, 0)
        ranked = sorted(clauses, key=lambda clause: (-clause.score, clause.ambiguity))
        probs = (
            clause.score / (1 + clause.ambiguity * excess_ratio * bool(rank))
            for rank, clause in enumerate(ranked)
        )
        return 1.0 - math.prod(1.0 - prob for prob in probs)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct column with the text's overall `score` (0 to 1) and its matched `clauses` with their spans.

    The score is the probability that at least one clause is a real attack. Null or empty text scores 0, and
    texts are never truncated. The result depends only on the text, so duplicate rows get the same score,
    empty input produces empty output, and no shuffle is needed.
    """

    def build_prediction(text: str, clauses: list[Clause]) -> tuple[float, list[dict]]:
        return model.score(clauses, len(text)), [clause._asdict() for clause in clauses]

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def match_grammar(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            chunk.to_pylist() for texts in batches for chunk in iter_text_chunks(texts)
        ):
            yield pa.array(
                list(map(build_prediction, chunk, model.clauses(chunk))),
                _PREDICTION_TYPE,
            )

    return match_grammar(sanitize_text(text))


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 40_000,
    min_evidence: float = 10.0,
) -> ToxicityModel:
    """Learn the lexicon from `documents_df` and `labels_df` (`doc_id`, and `toxic` as 0 or 1).

    Training uses at most `max_examples` labelled ids, sampled by hash. A word or stem needs a
    log-likelihood ratio of at least `min_evidence` in favor of toxicity, and must rank in the top three for
    at least two toxic texts. This excludes words that merely co-occur with abuse and limits the learned
    lexicon to 1.5 entries per example.

    Null ids and null labels are ignored, texts are deduplicated, and a text with conflicting labels is
    treated as toxic. Without labels, the model uses only the English seed lexicon.
    """
    examples_df = _build_training_examples(documents_df, labels_df, max_examples)
    occurrences_df = examples_df.select(
        "example", "toxic", explode("words").alias("word")
    )
    word_counts_df = settle(
        occurrences_df.groupBy("word").agg(
            count_if("toxic").alias("toxic"), expr("count_if(NOT toxic) AS clean")
        )
    )
    base_rate_expr = "(zeroifnull(sum(size(words)) FILTER (WHERE toxic)) + 1) / (zeroifnull(sum(size(words))) + 2)"
    base_rate, typical_chars = examples_df.selectExpr(
        base_rate_expr, "avg(chars)"
    ).first()

    def build_seed_entries(lexicon: list[str]) -> dict[str, Entry]:
        counts = [
            *((word, 0, 0) for word in lexicon),
            *word_counts_df.where(col("word").isin(lexicon)).collect(),
        ]
        return {
            word: Entry.from_counts(
                _PRIOR_WEIGHT + n_toxic / _VOTES_PER_EXAMPLE, n_clean
            )
            for word, n_toxic, n_clean in counts
        }

    selected_rows = _select_entries_by_vote(
        occurrences_df,
        _select_best_entry_per_word(word_counts_df, base_rate, min_evidence),
    ).collect()
    learned = {
        row.entry: Entry.from_counts(row.credit, row.clean) for row in selected_rows
    }
    return ToxicityModel(
        learned | build_seed_entries(ENGLISH_ABUSE),
        build_seed_entries(ENGLISH_VIOLENCE),
        typical_chars or TYPICAL_CHARS,
    )


def _build_training_examples(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return the hash (`example`), `toxic` label, length (`chars`) and distinct `words` of each distinct sampled text."""
    doc_labels = labels_df.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(expr("bool_or(boolean(toxic)) AS toxic"))
    sample_df = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts_df = (
        documents_df.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select("toxic", sanitize_text().alias("text"))
    )
    examples_df = get_first_per_key(
        with_columns(texts_df, example="xxhash64(text)"), ["example"], [desc("toxic")]
    )
    words = regexp_extract_all(
        replace(lower("text"), lit("’"), lit("'")), lit(_WORD), 0
    )
    return settle(
        with_columns(
            examples_df, chars="length(text)", words=array_distinct(words)
        ).drop("text")
    )


def _select_best_entry_per_word(
    word_counts_df: DataFrame, base_rate: float, min_evidence: float
) -> DataFrame:
    """For each `word`, select the entry (the word or a stem) with the highest log-likelihood ratio (`evidence`).

    `base_rate` is the fraction of an entry's occurrences expected in toxic texts by chance.
    """
    stems = [
        f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    ]
    variants_df = with_columns(
        word_counts_df, entry=f"explode(array(word, {', '.join(stems)}))"
    ).where("entry IS NOT NULL")
    entries_df = variants_df.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    n_toxic = col("toxic")
    n_clean = col("clean")
    toxic_rate = expr("toxic / (toxic + clean)")
    evidence = n_toxic * ln(toxic_rate / base_rate) + zeroifnull(
        n_clean * ln((1 - toxic_rate) / (1 - base_rate))
    )
    significant_df = entries_df.where(
        (evidence >= min_evidence) & (2 * toxic_rate >= 1 + base_rate)
    ).withColumn("evidence", evidence)
    candidates_df = join_lookup(
        variants_df.where("toxic > 0").select("word", "entry"),
        significant_df,
        ["entry"],
    )
    return get_first_per_key(
        candidates_df,
        ["word"],
        [desc("evidence"), expr("entry LIKE '%*'"), desc(F.length("entry"))],
    )


def _select_entries_by_vote(
    occurrences_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Select the entries that are among the top-ranked for at least two toxic examples.

    Each example splits one unit of `credit` among its top entries in proportion to their odds of being toxic.
    """
    candidates_df = (
        join_lookup(occurrences_df.where("toxic").drop("toxic"), entries_df, ["word"])
        .drop("word")
        .distinct()
    )
    votes_df = get_top_n_per_key(
        candidates_df,
        ["example"],
        [desc("evidence"), "entry"],
        _VOTES_PER_EXAMPLE,
        "rank",
    )
    odds = expr("toxic / (clean + 1)")
    votes_df = votes_df.withColumn(
        "credit", odds / F.sum(odds).over(Window.partitionBy("example"))
    )
    votes_by_entry = votes_df.groupBy("entry", "evidence", "clean")
    return votes_by_entry.agg(
        F.sum("credit").alias("credit"), count("*").alias("votes")
    ).where("votes >= 2")
