"""Settings shared by the corpus queries and the corpus pipeline."""

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT_ID = 1
SEQUENCE_TOKENS = 4096
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

MIN_LANGUAGE_SCORE = 0.3
MIN_QUALITY = 0.5
MIN_TOXICITY = 0.3
