"""Document fingerprinting with spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose but rare in menus, tables and advertisements. A signature is a stop word (the
*anchor*) plus a chain of the content words that follow it. A fingerprint is the set of a text's signatures, so it
captures the main content and ignores boilerplate. Fingerprints are compared by Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
    when,
)

from rosterflow.llm.corpus import sanitize_text
from rosterflow.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    WordBuffer,
    list_column,
    slice_text_batches,
)
from rosterflow.llm.vectors import GOLDEN_GAMMA, changes, mix64
from rosterflow.operators.ordering import require_positive

# Articles, auxiliaries, conjunctions and prepositions of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from has have in is it of on that the this to was were with "
    "au aux avec dans de des du en est et la le les pas pour que qui sont sur un une "
    "als auch auf das dem den der die ein eine für im ist mit nicht sich sind und von zu "
    "al con del el es las lo los no para por se son su una y"
)
SIGNATURE_BITS = 48


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings: after each anchor, take every ``spot_distance``-th content word, up to ``chain_length``."""

    anchors: str = COMMON_WORDS
    spot_distance: int = 1
    chain_length: int = 2

    def __post_init__(self):
        require_positive(
            spot_distance=self.spot_distance, chain_length=self.chain_length
        )


def spot_signatures(
    text: Column | str, rule: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Compute a text's fingerprint as a sorted array of distinct 48-bit signature hashes.

    Text is tokenized on non-alphanumeric ASCII characters and A-Z is lowercased. A chain may be truncated at the end
    of the text. If no anchor is followed by a content word, every word is treated as both, so the fingerprint is empty
    only for null texts and texts without words. Long texts keep all their signatures. The fingerprint depends only on
    the text and ``rule``, so duplicate rows get the same value and other columns have no effect.
    """

    @arrow_udf("array<bigint>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        anchor_hashes = pa.array(
            WordBuffer(pa.array([rule.anchors]), PUNCTUATION_SPLIT_TABLE).hashes
        )
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _compute_signatures(
                    WordBuffer(batch["text"], PUNCTUATION_SPLIT_TABLE),
                    anchor_hashes,
                    rule,
                )
                for batch in batches
            ]
        )

    return fingerprint(sanitize_text(text))


def fingerprint_to_hex(signatures: Column | str) -> Column:
    """Encode a fingerprint as a hex string with 12 digits per signature."""
    hex_signatures = transform(
        signatures, lambda signature: lpad(F.hex(signature), SIGNATURE_BITS // 4, "0")
    )
    return lower(array_join(hex_signatures, ""))


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or null if it is below ``at_least``.

    Two empty fingerprints have similarity 1. The length ratio is an upper bound on similarity, so pairs that differ
    too much in length are pruned without computing their intersection.
    """
    sizes = size(left), size(right)
    intersection_size = size(array_intersect(left, right))
    similarity = transform(
        array(intersection_size),
        lambda overlap: coalesce(try_divide(overlap, sum(sizes) - overlap), lit(1.0)),
    )
    upper_bound = coalesce(try_divide(least(*sizes), greatest(*sizes)), lit(1.0))
    return when(
        upper_bound >= at_least,
        get(F.filter(similarity, lambda value: value >= at_least), 0),
    )


def _compute_signatures(
    words: WordBuffer, anchor_hashes: pa.Array, rule: SpotSignatureConfig
) -> pa.Array:
    num_docs = len(words.counts)
    doc_idx = words.owners
    is_anchor = pc.is_in(words.hashes, anchor_hashes).to_numpy(zero_copy_only=False)
    starts_chain = is_anchor[:-1] & ~is_anchor[1:] & (doc_idx[:-1] == doc_idx[1:])
    use_fallback = (np.bincount(doc_idx[:-1][starts_chain], minlength=num_docs) == 0)[
        doc_idx
    ]
    is_content = ~is_anchor | use_fallback
    anchor_idx = np.flatnonzero(is_anchor | use_fallback)
    content_idx = np.append(np.flatnonzero(is_content), len(doc_idx))

    content_offsets = np.cumsum(is_content)[anchor_idx]
    text_ends = words.bounds[doc_idx[anchor_idx] + 1]
    chain_hashes = words.hashes[anchor_idx]
    for step in range(1, rule.chain_length + 1):
        word_idx = content_idx.take(
            content_offsets + step * rule.spot_distance - 1, mode="clip"
        )
        chain_hashes = chain_hashes * GOLDEN_GAMMA + np.where(
            word_idx < text_ends, words.hashes.take(word_idx, mode="clip"), 0
        )
    is_valid_chain = (content_idx[content_offsets] < text_ends) | use_fallback[
        anchor_idx
    ]

    packed = (
        doc_idx[anchor_idx].astype(np.uint64) << SIGNATURE_BITS
        | mix64(chain_hashes) >> 64 - SIGNATURE_BITS
    )
    packed = np.sort(packed[is_valid_chain]).view(np.int64)
    packed = packed[changes(packed)]
    return list_column(
        packed & ((1 << SIGNATURE_BITS) - 1),
        np.bincount(packed >> SIGNATURE_BITS, minlength=num_docs),
    )
