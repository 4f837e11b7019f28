"""Generate synthetic training data for the PII tagger, for teams without annotated data.

Synthetic PII and hard negatives are inserted into passages sampled from the corpus. The tagger therefore learns what
ordinary text looks like in this corpus, and the table contains no real personal data beyond what the corpus has.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.llm.columns import WORD_PATTERN, bottom_k_prefilter

# Value templates and possible prefixes for each PII kind. Placeholders: # digit, ^ uppercase letter, & lowercase
# letter, ~ hexadecimal digit, * letter or digit, {w} word from the passage, {W} capitalized word from the passage.
PII_TEMPLATES = {
    "name": (
        ("{W} {W}", "{W}", "{W} ^. {W}"),
        ("Mr", "Mrs.", "Ms.", "Dr.", "Prof.", "Dear", "Name:", "my name is"),
    ),
    "address": (
        (
            "## {W} Street",
            "### {W} Avenue",
            "# {W} {W} Road",
            "#### {W} Lane",
            "## {W} St",
            "### {W} Rd",
            "## {W} Ave",
        ),
        ("", "", "at", "Address:"),
    ),
    "phone": (
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "+# (###) ###-####",
            "+## ## #### ####",
        ),
        ("", "", "call", "Tel:", "phone", "mobile", "Fax:"),
    ),
    "email": (
        (
            "{w}@{w}.org",
            "{w}.##@{w}#.{w}.com",
            "{w} at {w} dot com",
            "{w} [at] {w} [dot] org",
            "{w}(at){w}.net",
        ),
        ("", "", "mail"),
    ),
    "ip": (
        (
            "1##.##.#.1##",
            "##.1##.1##.##",
            "~~~~:~~~:~~~~:~~~~:~~~~:~~~~:~~:~~~~",
            "~~~~:~~~::~~~~:~",
        ),
        ("", "IP"),
    ),
    "card": (
        ("#### #### #### ####", "####-####-####-####", "####.####.####.####"),
        ("", "card"),
    ),
    "id_number": (("###-##-####", "^^#######"), ("", "SSN", "passport")),
    "account": (
        ("^^## #### #### #### #### ##", "^^##^^^^##########"),
        ("", "IBAN", "account"),
    ),
    "birth_date": (
        ("0#/1#/19##", "19##-0#-2#", "1#.0#.19##"),
        ("born", "born on", "DOB:"),
    ),
    "secret": (
        ("~" * 32, "~" * 40, "~" * 64, "*" * 28, "{w}_" + "*" * 32),
        ("", "token =", "token:", "secret =", "key", "password:"),
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "19##",
        "#.#",
        "#.##.#",
        "##,###",
        "##%",
        "$##.##",
        "1#:3#",
        "##-##",
        "(19##)",
        "######",
        "^#",
    ),
    *(
        "0#/1#/20##",
        "20##-0#-2#",
        "version #.#",
        "^^^-###",
        "{W} {W}",
        "{W} {W} {W}",
        "^^ ^^-^^",
        "www.{w}.org/{w}",
    ),
    *(
        "at {w}",
        "at {W}",
        "call {w}",
        "key {w}",
        "the name",
        "the road",
        "the street",
        "card {w}",
        "phone {w}",
        "dear",
    ),
    *(
        "^. {W}",
        "^&. {W}",
        "^&&. {W}",
        "^& {W}",
        "{W}. {W}",
        "At {W} {W}",
        "at {w} {w} {w}",
        "{w} st",
        "{w}. St",
    ),
)
PASSAGE_CHARS = 400
EXAMPLE_WORDS = 12

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "&": string.ascii_lowercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_SCHEMA = "text string, spans array<struct<kind string, start bigint, end bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_synthetic_examples(
    docs: DataFrame, count: int = 4_000, seed: int = 42
) -> DataFrame:
    """Return ``count`` rows of ``text`` and ``spans``, built from a hash-based sample of up to ``count`` documents.

    Words containing a digit or an at sign are dropped from the passages, since they might be unlabelled PII. Null and
    empty texts are skipped, and identical texts are deduplicated. If there are too few passages they are reused
    round-robin, and if there are none the result is empty.
    """
    text_hash = F.xxhash64("text", F.lit(seed))
    start = F.pmod(
        text_hash, F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))
    ).cast("int")
    passage = F.substring("text", start + 1, F.lit(PASSAGE_CHARS)).alias("passage")
    passages_df = docs.where(
        (F.col("text") != "") & bottom_k_prefilter(text_hash, count, docs.count())
    ).select(text_hash.alias("draw"), passage)

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = random.Random(seed)
        passages = [text for batch in batches for text in batch["passage"].to_pylist()]
        if passages:
            texts, spans = zip(
                *(
                    _generate_example(text, rng)
                    for text in islice(cycle(passages), count)
                )
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    return (
        passages_df.distinct()
        .orderBy("draw")
        .limit(count)
        .mapInArrow(generate_batches, _SCHEMA)
    )


def _generate_example(passage: str, rng: random.Random) -> tuple[str, list[tuple]]:
    """Insert a hard negative and, 90% of the time, one synthetic PII value into an excerpt of the passage."""
    words = [
        word
        for word in re.findall(WORD_PATTERN, passage)
        if not re.search("[0-9@]", word)
    ]
    vocabulary = [
        word.lower()
        for word in words
        if word.isascii() and word.isalpha() and len(word) > 2
    ] or ["sample"]

    def fill_placeholder(match: re.Match) -> str:
        replacement = rng.choice(_PLACEHOLDER_ALPHABETS.get(match[0], vocabulary))
        return replacement.capitalize() if match[0] == "{W}" else replacement

    def render_random_template(templates: tuple[str, ...]) -> str:
        return re.sub(r"[#^&~*]|\{[wW]}", fill_placeholder, rng.choice(templates))

    words = words[rng.randint(0, max(len(words) - EXAMPLE_WORDS, 0)) :][:EXAMPLE_WORDS]
    words.insert(
        rng.randint(0, len(words)),
        render_random_template(HARD_NEGATIVE_TEMPLATES)
        + rng.choice(("", "", ",", ".")),
    )
    if rng.random() < 0.1:
        return " ".join(words), []
    kind = rng.choice(list(PII_TEMPLATES))
    position = rng.randint(0, len(words))
    value = render_random_template(PII_TEMPLATES[kind][0])
    prefix = rng.choice(PII_TEMPLATES[kind][1])
    if kind == "secret" and rng.random() < 0.2:
        value = value.upper()
    open_punct, close_punct = rng.choice(
        (("", ""), ("", ""), ("", ","), ("", "."), ('"', '"'))
    )
    left_context = " ".join([*words[:position], *prefix.split(), open_punct])
    return " ".join([left_context + value + close_punct, *words[position:]]), [
        (kind, len(left_context), len(left_context) + len(value))
    ]
