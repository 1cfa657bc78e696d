"""Production settings shared by the corpus queries and the corpus pipeline."""

from tillworks.llm.mixing import MixPlan
from tillworks.llm.urls import ALLOW, BLOCK, UrlRule

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096

MIX_PLAN = MixPlan(weights=(5, 2, 1), budget=1.5, max_epochs=2)

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20

NUM_SHARDS = 8
