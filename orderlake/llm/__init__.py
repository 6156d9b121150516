"""Operators that prepare a text corpus for training a language model."""

from orderlake.llm.chat_format import ChatTemplate, format_conversations
from orderlake.llm.chat_layouts import (
    Layout,
    LayoutRegistry,
    Messages,
    Say,
    canonical_turns,
    json_conversations,
)
from orderlake.llm.embedding_dedup import link_recall, near_duplicate_embeddings
from orderlake.llm.fingerprints import likeness, near_fingerprints, simhash
from orderlake.llm.jaccard import jaccard_join
from orderlake.llm.language_id import LanguageProfiles
from orderlake.llm.packing import pack_documents, pack_pieces, packed_sequences
from orderlake.llm.piece_sampling import decode_pieces, sample_segmentations
from orderlake.llm.quality import QualityClassifier
from orderlake.llm.suffix_dedup import remove_repeats, repeated_spans, without_spans
from orderlake.llm.toxicity import ToxicityClassifier

__all__ = [
    "ChatTemplate",
    "LanguageProfiles",
    "Layout",
    "LayoutRegistry",
    "Messages",
    "QualityClassifier",
    "Say",
    "ToxicityClassifier",
    "canonical_turns",
    "decode_pieces",
    "format_conversations",
    "jaccard_join",
    "json_conversations",
    "likeness",
    "link_recall",
    "near_duplicate_embeddings",
    "near_fingerprints",
    "pack_documents",
    "pack_pieces",
    "packed_sequences",
    "remove_repeats",
    "repeated_spans",
    "sample_segmentations",
    "simhash",
    "without_spans",
]
