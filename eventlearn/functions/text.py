"""Text featurization stages and helpers for sparse term vectors.

The stages are MLlib's own JVM transformers, configured with the defaults
the issue classifiers use: lower-cased tokens split at every non-word
character, tokens of at least two characters, English stop words removed
ignoring case, and 16,384 hashed term buckets (MurmurHash3 x86_32, seed 42).
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame

# Split at every character outside [A-Za-z0-9_] (Java's ASCII \W).
TOKEN_SPLIT_PATTERN = r"\W"
# Shorter tokens are dropped.
MIN_TOKEN_LENGTH = 2
# Number of hashed term buckets.
NUM_FEATURES = 16384
# Buckets found in fewer documents get an inverse document frequency of 0.
MIN_DOC_FREQ = 10

# Spark's default English stop-word list (181 words, in its own order). The
# remover loads it from Spark; this copy states it for SQL and for readers.
ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
    i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
    they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
    shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
    what's when's where's who's why's would
""".split()


def tokenizer(input_col: str = "text", output_col: str = "words") -> RegexTokenizer:
    """Lower-case, split at non-word characters, keep tokens of 2+ characters."""
    return RegexTokenizer(
        inputCol=input_col,
        outputCol=output_col,
        pattern=TOKEN_SPLIT_PATTERN,
        gaps=True,
        minTokenLength=MIN_TOKEN_LENGTH,
        toLowercase=True,
    )


def stop_word_remover(input_col: str = "words", output_col: str = "filtered_words") -> StopWordsRemover:
    """Drop Spark's default English stop words, ignoring case."""
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=StopWordsRemover.loadDefaultStopWords("english"),
        caseSensitive=False,
    )


def hashing_tf(
    input_col: str = "filtered_words", output_col: str = "hashed_words", num_features: int = NUM_FEATURES
) -> HashingTF:
    """Count tokens into hashed buckets."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "hashed_words", output_col: str = "features", min_doc_freq: int = MIN_DOC_FREQ) -> IDF:
    """Weight bucket counts by ln((n + 1) / (df + 1)), or 0 below ``min_doc_freq``."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq)


def featurize_terms(df: DataFrame, text_col: str = "text", num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``words``, ``filtered_words`` and ``hashed_words`` columns.

    The three stages are stateless, so their output can be computed once and
    reused by every fit that needs it.
    """
    df = tokenizer(text_col, "words").transform(df)
    df = stop_word_remover("words", "filtered_words").transform(df)
    return hashing_tf("filtered_words", "hashed_words", num_features).transform(df)
