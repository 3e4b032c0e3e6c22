"""Configuration shared by the corpus queries and the corpus pipeline."""

import logging
import os

from pyspark.sql import SparkSession

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Spark redacts a config value in its logs if the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.repocatalog.pseudonyms.secret"
_PUBLIC_FALLBACK_KEY = "public key for trial runs"


def get_tokenizer_path(directory: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to a publicly known key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set: anyone can undo pseudonyms.", PSEUDONYM_KEY_CONF
    )
    return _PUBLIC_FALLBACK_KEY
