"""I-Match fingerprints with lexicon randomisation, in built-in functions only.

A text is reduced to its distinct terms of middling inverse document frequency: commoner ones say
nothing about it, and rarer ones are often typos. Those are sorted and hashed. One changed term
changes that hash, so the same is done for several random subsets of the lexicon, of which some will
lack that term. See Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection"
(2002), and Kolcz et al., "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004).
"""

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tagtide.functions.arrays import constant_array, bind_once
from tagtide.llm.corpus import Corpus
from tagtide.operators.joins import lookup_join
from tagtide.staging import materialize_with_size

_INLINE_TERMS = 250_000
_TERMS_PER_BUCKET = 4


class IMatch:
    """The lexicon of a corpus, and fingerprints made with it.

    Terms are lower-cased runs of letters and digits, held as 64-bit hashes. The lexicon has those
    that are in two rows or more and whose ``ln(rows / rows with the term)`` lies in ``idf_band``.
    Subset i keeps each term with the probability ``keep_share ** i``, so the first hashes tell near
    copies apart and the last ones still notice a distant likeness. A text with fewer than
    ``min_terms`` terms in the lexicon uses all of its terms, or unrelated short texts would agree.
    """

    def __init__(
        self,
        docs: DataFrame,
        idf_band: tuple[float, float] = (1.5, 7.5),
        n_subsets: int = 12,
        keep_share: float = 2 / 3,
        min_terms: int = 5,
        seed: int = 42,
    ):
        self._shares = [keep_share**number for number in range(n_subsets)]
        self._min_terms, self._seed = min_terms, seed
        n_rows = docs.count()
        most, fewest = (n_rows * math.exp(-idf) for idf in idf_band)
        frequencies = (
            docs.select(explode(_terms(col("text"))).alias("term"))
            .groupBy("term")
            .count()
        )
        self.lexicon = materialize_with_size(
            frequencies.filter(col("count").between(max(fewest, 2), most)).select(
                "term"
            )
        )

    def fingerprint(
        self, docs: DataFrame, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of a text column: one hexadecimal hash per subset, joined by colons.

        The hash of an empty subset is left out, so null, empty and termless texts give only colons.
        A lexicon that is small enough is probed within the row; a larger one is joined to the terms.
        """
        terms = _terms(col(text))
        if self.lexicon.fits_broadcast and self.lexicon.n_rows <= _INLINE_TERMS:
            return docs.withColumn(
                name,
                bind_once(
                    terms, lambda own: self._hashes(F.filter(own, self._is_listed), own)
                ),
            )
        corpus = Corpus(docs)
        listed = lookup_join(
            corpus.select(explode(terms).alias("term")),
            self.lexicon,
            ["term"],
            "left_semi",
        )
        by_document = listed.groupBy("key").agg(collect_list("term").alias("terms"))
        return corpus.attach(
            by_document, lambda found: {name: self._hashes(found["terms"], terms)}
        )

    @cached_property
    def _is_listed(self) -> Callable[[Column], Column]:
        buckets = [[] for _ in range(self.lexicon.n_rows // _TERMS_PER_BUCKET + 1)]
        for (term,) in self.lexicon.rows.collect():
            buckets[term % len(buckets)].append(term)
        table = constant_array(buckets, "array<array<bigint>>")
        return lambda term: array_contains(
            get(table, pmod(term, lit(len(buckets))).cast("int")), term
        )

    def _hashes(self, listed: Column, all_terms: Column) -> Column:
        def subset_hash(terms: Column, number: int, share: float) -> Column:
            if share < 1:
                limit = int((share - 0.5) * 2**64)
                salt = xxhash64(lit(self._seed), lit(number))
                terms = F.filter(
                    terms, lambda term: xxhash64(term.bitwiseXOR(salt)) < limit
                )
            return bind_once(
                terms,
                lambda kept: when(
                    size(kept) > 0, lower(F.hex(xxhash64(kept)))
                ).otherwise(""),
            )

        def joined_hashes(terms: Column) -> Column:
            return concat_ws(
                ":",
                *(
                    subset_hash(terms, number, share)
                    for number, share in enumerate(self._shares)
                ),
            )

        chosen = bind_once(
            listed,
            lambda found: when(size(found) >= self._min_terms, found).otherwise(
                all_terms
            ),
        )
        return bind_once(sort_array(chosen), joined_hashes)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """The share of equal hashes among the subsets that either fingerprint has; 1 if neither has any."""

    def agrees(one: Column, other: Column) -> Column:
        return when((one != "") | (other != ""), one == other)

    def share(votes: Column) -> Column:
        return when(size(votes) == 0, 1.0).otherwise(
            size(array_remove(votes, False)) / size(votes)
        )

    return bind_once(
        array_compact(zip_with(split(first, ":"), split(second, ":"), agrees)), share
    )


def _terms(text: Column) -> Column:
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))
