"""Generate synthetic labelled examples for training the PII detector on an unlabelled corpus.

Synthetic PII values and hard negatives are inserted into corpus excerpts, with or without
a context keyword, and sometimes after a misleading one. All values
are randomly generated rather than taken from real people.
"""

import re
from collections.abc import Iterable, Iterator
from random import Random
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from topictables.llm.documents import sanitize_text
from topictables.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    iban_mod97,
    passes_luhn,
)
from topictables.plans.workspace import checkpoint_with_metrics

N_EXAMPLES = 6000

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

# Template placeholders: # is a digit, ~ a hexadecimal digit, * a word, and ? a check digit.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "*.*@*.example",
        "* [at] * [dot] com",
        "*(at)*(dot)org",
        "*## at * dot com",
        "*.* at * dot co dot uk",
    ],
    "ip": [
        "1##.##.1##.##",
        "2001:db8:~~~~:~~~~:~~~~:~~~:~~~~:~~~~",
        "2001:db8::~~~~:~~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
    ],
    "card": [
        "4### #### #### ###?",
        "5##############?",
        "4###.####.####.###?",
        "5###-####-####-###?",
        "4###########?",
    ],
    "phone": [
        *("+1 (###) ###-####", "+49 ### #######"),
        *("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
    ],
    "ssn": ["1##-##-####", "4##-##-####"],
    "iban": [
        "DE?? #### #### #### #### ##",
        "FR?? #### #### #### #### #### ###",
        "ES??####################",
    ],
}
_CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": [
        "0### #######",
        "### ### ###",
        "###-####",
        "0##/########",
        "0## #### ####",
    ],
    "ssn": ["2########", "3## ## ####"],
    "birth_date": ["19##-0#-1#", "1#.0#.19##", "0#/2#/200#"],
}
_HARD_NEGATIVE_TEMPLATES = [
    *("#" * length for length in range(2, 13)),
    *("~" * 16, "~" * 40, "*##########*"),
    *("##.##", "###.##", "## ###", "## ### ###", "19##-20##", "##-##", "##/##"),
    *(
        "1#:##:##",
        "20##-0#-1#",
        "#.##.####.###",
        "3##.#.9##.#",
        "978-#-###-#####-#",
        "97###########",
    ),
    *(
        "1#########",
        "9###############",
        "8###-####-####-####",
        "##-####-###",
        "## ## ##",
        "XK##############",
    ),
]
_EXCERPT_CHARS = 120


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Return about `n_examples` rows of `text` and ground-truth `spans`. Deterministic for a given corpus."""
    texts = docs.select(
        sanitize_text().alias("text"), xxhash64("doc_id", sanitize_text()).alias("draw")
    )
    # Downsample first so the input to the final limit does not grow with the number of tasks.
    downsampled = texts.where(pmod("draw", lit(docs.count() + 1)) <= 2 * n_examples)
    start = (
        pmod("draw", greatest(F.length("text") - _EXCERPT_CHARS, lit(1))).cast("int")
        + 1
    )
    excerpts = downsampled.select(
        substring("text", start, lit(_EXCERPT_CHARS)).alias("excerpt"), "draw"
    ).distinct()
    # Add one blank excerpt so a detector can be trained even on an empty corpus.
    blank_excerpt = docs.sparkSession.range(1, numPartitions=1).select(lit(""), "id")
    sample = excerpts.orderBy("draw").limit(n_examples).union(blank_excerpt)
    sample, metrics = checkpoint_with_metrics(sample, n_excerpts=count("*"))
    variants = explode(
        sequence(lit(1), lit(max(n_examples // metrics["n_excerpts"], 1)))
    )
    return sample.withColumn("variant", variants).mapInArrow(
        _generate_example_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
    )


def _generate_example_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _generate_example(row["excerpt"], Random(f"{row['draw']}/{row['variant']}"))
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _EXAMPLE_SCHEMA)


def _generate_example(excerpt: str, rng: Random) -> dict:
    # Remove tokens that could be PII already in the excerpt, since they would be unlabelled.
    words = re.sub(r"\S*[0-9@]\S*", "", excerpt).split()
    template_group = rng.choice(
        [
            _UNAMBIGUOUS_TEMPLATES,
            _UNAMBIGUOUS_TEMPLATES,
            _CONTEXT_DEPENDENT_TEMPLATES,
            _CONTEXT_DEPENDENT_TEMPLATES,
            None,
            None,
        ]
    )
    kind, templates = (
        rng.choice(list(template_group.items()))
        if template_group
        else (None, _HARD_NEGATIVE_TEMPLATES)
    )
    has_pii_context = bool(kind) and rng.random() < 0.5
    is_pii = has_pii_context or template_group is _UNAMBIGUOUS_TEMPLATES
    context_prefix = ""
    if has_pii_context or (not is_pii and rng.random() < 0.5):
        context_prefix = rng.choice(
            CONTEXT_KEYWORDS[kind] if has_pii_context else NON_PII_KEYWORDS
        ) + rng.choice([" ", ": ", " is ", " me on "])
        if kind and rng.random() < 0.3:
            context_prefix = f"{rng.choice(NON_PII_KEYWORDS if has_pii_context else CONTEXT_KEYWORDS[kind])} {context_prefix}"
    insert_idx = rng.randint(0, len(words))
    before = " ".join([*words[:insert_idx], context_prefix])
    value = _fill_template(rng.choice(templates), rng)
    after = " ".join([rng.choice(["", ".", ","]), *words[insert_idx:]])
    spans = [(kind, len(before), len(before) + len(value))] if is_pii else []
    return {"text": before + value + after, "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "*":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(digits if match[0] == "#" else digits + "abcdef")

    value = re.sub(r"[#~*]", fill_placeholder, template)
    if "??" in value:
        return value.replace("??", f"{98 - iban_mod97(value.replace('??', '00')):02d}")
    card_candidates = (value.replace("?", digit) for digit in digits)
    return (
        next(filter(lambda card: passes_luhn(extract_digits(card)), card_candidates))
        if "?" in value
        else value
    )
