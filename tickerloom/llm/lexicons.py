"""Lexicons for the toxicity voters: general English word lists and lists learned from labels."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import sizes_to_offsets, parent_indices, to_list_array
from tickerloom.llm.words import ALPHANUMERIC, TokenizedTexts, map_texts
from tickerloom.workspace import checkpointed

_STEM_LENGTHS = (3, 4, 5, 6)
_MIN_TOXIC_TEXTS = 3
_MIN_PRECISION = 0.75
_NOMINEES = 2
_PARTS = 3
# Non-ASCII Unicode blocks of punctuation, symbols and emoji.
_SYMBOL_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)


@dataclass(frozen=True)
class Lexicon:
    """A named list of lowercase terms. A term ending in ``*`` is a stem, matched as a prefix."""

    name: str
    terms: tuple[str, ...]


# Common abusive English terms, used to bootstrap the voters when there are no labels.
GENERAL_LEXICONS = tuple(
    Lexicon(name, tuple(terms.split()))
    for name, terms in {
        "insults": "cretin cretins idiot* imbecil* jerk jerks loser losers moron* stupid*",
        "contempt": "despicable disgusting pathetic scum scumbag* subhuman vermin worthless",
        "profanity": "asshole* bastard* bitch* bullshit* dickhead* fuck* motherfuck* wanker*",
    }.items()
)


def tokenise_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, in any script."""
    return TokenizedTexts(
        pc.utf8_lower(pc.replace_substring_regex(texts, _SYMBOL_PATTERN, " ")),
        ALPHANUMERIC,
    )


class LexiconMatcher:
    """Counts the words that match each of the given lexicons."""

    def __init__(self, lexicons: Sequence[Lexicon]):
        self._count = len(lexicons)
        masks_by_length: dict[int, dict[str, int]] = {}
        for index, lexicon in enumerate(lexicons):
            for term in lexicon.terms:
                stem = term.removesuffix("*")
                masks = masks_by_length.setdefault(0 if stem == term else len(stem), {})
                masks[stem] = masks.get(stem, 0) | 1 << index
        self._tables = [
            (length, pa.array(masks.keys()), np.array([*masks.values(), 0]))
            for length, masks in masks_by_length.items()
        ]

    def hits(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Count the words in each text that match each lexicon, and that match any lexicon."""
        vocabulary, word_ids = words.encoded()
        lexicon_masks = np.zeros(len(vocabulary), np.int64)
        for length, terms, masks in self._tables:
            keys = (
                pc.utf8_slice_codeunits(vocabulary, 0, length) if length else vocabulary
            )
            lexicon_masks |= masks[pc.index_in(keys, terms).fill_null(-1).to_numpy()]
        match_positions = np.flatnonzero(lexicon_masks[word_ids])
        rows = (
            np.searchsorted(
                sizes_to_offsets(words.sizes), match_positions, side="right"
            )
            - 1
        )
        hits = np.zeros((len(words.sizes), self._count), np.int64)
        np.add.at(
            hits,
            rows,
            lexicon_masks[word_ids[match_positions], None] >> np.arange(self._count)
            & 1,
        )
        return hits, np.bincount(rows, minlength=len(words.sizes))


def learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Learn word and stem lexicons, in any language, from a sample of ``text`` and ``label``.

    A term is a candidate if the texts containing it are mostly toxic. Harmless words also pass that
    test when a toxic text has many duplicates, so each toxic text contributes only its top two
    words and top two stems, which also bounds the result size. Terms are hash-partitioned into
    several lexicons, so the label model can estimate the accuracy of each from their agreement.
    """
    distinct_words = map_texts(_distinct_words, "array<string>", text="text")
    texts = checkpointed(
        examples.select("doc_id", "label", distinct_words.alias("words"))
    )
    words = texts.select("doc_id", "label", F.explode("words").alias("word"))
    stems = (
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in _STEM_LENGTHS
    )
    terms = F.explode(F.array("word", *stems)).alias("term")
    candidates = (
        words.groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .select(terms, "toxic", "texts")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            (F.sum("toxic") / F.sum("texts")).alias("precision"),
        )
        .filter(
            (F.col("toxic") >= _MIN_TOXIC_TEXTS)
            & (F.col("precision") >= _MIN_PRECISION)
        )
    )
    sort_key = F.struct(F.col("toxic") * F.col("precision"), F.length("term"), "term")
    rank_window = Window.partitionBy("doc_id", "is_stem").orderBy(F.desc("best"))
    top_terms = (
        words.filter("label > 0.5")
        .select("doc_id", "word", terms)
        .join(candidates, "term")
        .groupBy("doc_id", "word", F.endswith("term", F.lit("*")).alias("is_stem"))
        .agg(F.max(sort_key).alias("best"))
        .withColumn("rank", F.dense_rank().over(rank_window))
        .filter(F.col("rank") <= _NOMINEES)
    )
    terms_by_lexicon: dict[str, list[str]] = {}
    for (term,) in sorted(top_terms.select("best.term").distinct().collect()):
        kind = "stems" if term.endswith("*") else "words"
        terms_by_lexicon.setdefault(
            f"learned_{kind}_{zlib.crc32(term.encode()) % _PARTS}", []
        ).append(term)
    return [
        Lexicon(name, tuple(terms_by_lexicon[name]))
        for name in sorted(terms_by_lexicon)
    ]


def _distinct_words(batch: pa.RecordBatch) -> pa.ListArray:
    words = tokenise_words(batch["text"])
    vocabulary, word_ids = words.encoded()
    rows, word_ids = np.divmod(
        np.unique_counts(parent_indices(words.sizes) << 32 | word_ids).values, 1 << 32
    )
    return to_list_array(
        vocabulary.take(word_ids), np.bincount(rows, minlength=len(words.sizes))
    )
