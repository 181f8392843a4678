"""Column expressions and featurization stages."""

from eventlearn.functions.events import (
    ALLOWED_LABELS,
    allowed_labels,
    capitalize_first,
    issue_text,
    label_names,
    refine_event_type,
)
from eventlearn.functions.text import (
    featurize_terms,
    hashing_tf,
    idf,
    stop_word_remover,
    tokenizer,
)

__all__ = [
    "ALLOWED_LABELS",
    "allowed_labels",
    "capitalize_first",
    "featurize_terms",
    "hashing_tf",
    "idf",
    "issue_text",
    "label_names",
    "refine_event_type",
    "stop_word_remover",
    "tokenizer",
]
