"""Weak supervision for training the PII tagger on unannotated corpora.

Corpus texts are labelled with regex patterns and used as background text. Synthetic mentions are
then inserted: one with a context cue, plus uncued repeats that can only be identified through their
link to the cued mention. Hard negatives with the same format but a non-PII context are repeated in
the same way. All values are randomly generated.
"""

import random
import re
import string
from collections.abc import Callable, Sequence

from foldwise.llm.pii_patterns import Span, is_card, pattern_spans

type Example = tuple[str, list[Span]]

MIN_EXAMPLES = 720
VALUES_PER_EXAMPLE = 8
LOWERCASE_FRACTION = 0.2
_CREDENTIAL = re.compile(
    r"(?i)\b(?:token|secret|password|key)\s*[=:]\s*[\"']?([a-z0-9]{8,})"
)
_FILLER_TEXT = "The notes were read on Monday. It is a short list, and the rest was kept. They left."

# Templates that introduce PII. The non-PII and hard-negative templates follow below.
_CUE_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mr {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Dr {}",
            "Prof. {}",
            "Dear {},",
        ),
        *("my name is {}", "My name is {}.", "Name: {}", "signed by {}", "Regards, {}"),
        *("Herr {}", "Frau {}", "Madame {}", "Monsieur {}", "Señor {}", "Señora {}"),
        *(
            "Patient: {}",
            "Customer: {}",
            "Author: {}",
            "Contact {} at",
            "Hi {},",
            "Sincerely, {}",
        ),
    ),
    "secret": (
        *(
            'token = "{}"',
            "token={}",
            'api_key = "{}"',
            "key: {}",
            "secret='{}'",
            "Bearer {}",
        ),
        *("password: {}", 'password = "{}"', "password is {}"),
    ),
    "phone": (
        "call {}",
        "Call me at {}",
        "Phone: {}",
        "phone {}",
        "Tel. {}",
        "mobile {}",
    ),
    "id": (
        "SSN {}",
        "SSN: {}",
        "passport {}",
        "Passport number {}",
        "social security number {}",
    ),
}
# Up to two lowercased words before the placeholder, for templates whose value can be a plain word.
CUE_WORDS = frozenset(
    tuple(re.findall(r"[^\W_]+", template.partition("{}")[0].lower())[-2:])
    for template in _CUE_TEMPLATES["name"] + _CUE_TEMPLATES["secret"]
)
# Cue words used in ordinary prose, where they do not introduce PII.
_NON_PII_TEMPLATES = (
    *(
        "the key {}",
        "a secret {}",
        "one token {}",
        "the password {}",
        "a name {}",
        "so dear {}",
    ),
    *("the bearer {}", "no key. {}", "by name, {}", "a secret, {}", "file name is {}"),
    *(
        "the patient {}",
        "a customer {}",
        "the author {}",
        "in contact {}",
        "sincerely {}",
    ),
)
_HARD_NEGATIVE_TEMPLATES = {
    "name": (
        *(
            "in {}",
            "the {}",
            "The {}",
            "it is {}",
            "made by {}",
            "Title: {}",
            "Fig. {}",
            "of {}",
        ),
        *("near {},", "and, {}", "see {}.", "{}"),
    ),
    "secret": (
        "commit {}",
        'checksum = "{}"',
        "build={}",
        "version: {}",
        "file is {}",
        "{}",
    ),
    "phone": (
        "order {}",
        "Pages: {}",
        "invoice number {}",
        "Vol. {}",
        "priced at {}",
        "{}",
    ),
    "id": ("ISBN {}", "part number {}", "Total: {}", "on {}", "{}"),
}


def _fill_digit_mask(rng: random.Random, *masks: str) -> str:
    return re.sub("9", lambda _: rng.choice(string.digits), rng.choice(masks))


def _generate_word(rng: random.Random) -> str:
    syllables = (rng.choice("bdfghklmnprstvz") + rng.choice("aeiou") for _ in range(6))
    return "".join(syllables)[: rng.randint(3, 11)]


def _generate_name(rng: random.Random) -> str:
    parts = (
        _generate_word(rng)[: 2 if rng.random() < 0.1 else None]
        for _ in range(rng.randint(1, 2))
    )
    return " ".join(parts).title()


def _generate_card_number(rng: random.Random) -> str:
    prefix = _fill_digit_mask(
        rng, "999999999999999", "9999 9999 9999 999", "9999-9999-9999-999"
    )
    valid_number = next(
        prefix + digit for digit in string.digits if is_card(prefix + digit)
    )
    return rng.choice((valid_number, prefix + rng.choice(string.digits)))


def _generate_secret(rng: random.Random) -> str:
    if rng.random() < LOWERCASE_FRACTION:
        return _generate_word(rng)
    alphabet = rng.choice(("0123456789abcdef", string.ascii_letters + string.digits))
    return "".join(
        rng.choices(alphabet, k=rng.choice((11, 19, 31, 39)))
    ) + _fill_digit_mask(rng, "9")


_VALUE_GENERATORS: dict[str, Callable[[random.Random], str]] = {
    "name": _generate_name,
    "secret": _generate_secret,
    "phone": lambda rng: _fill_digit_mask(
        rng, "999-999-9999", "999 999 9999", "999.999.9999", "099 9999999"
    ),
    "id": lambda rng: _fill_digit_mask(rng, "999-99-9999", "999999999", "X99999999"),
}
# Values labelled as PII only if a pattern matches: numbers, addresses, titles and repeated words.
_UNCUED_GENERATORS: tuple[Callable[[random.Random], str], ...] = (
    _generate_card_number,
    lambda rng: rng.choice(_NON_PII_TEMPLATES).format(_generate_word(rng)),
    lambda rng: f"{_generate_word(rng)}.{_fill_digit_mask(rng, '99')}@{_generate_word(rng)}.example",
    lambda rng: _fill_digit_mask(
        rng, "99.199.9.99", "999.999.999.999", "9.99.9", "9999-99-99", "9.9"
    ),
    lambda rng: _fill_digit_mask(
        rng, "+9 (999) 999-9999", "+99 99 9999 9999", "+99 999"
    ),
    lambda rng: " ".join(_generate_word(rng).title() for _ in range(rng.randint(2, 6))),
    lambda rng: " ".join(
        [_generate_word(rng).title() + rng.choice(("", "", ".", ","))]
        * rng.randint(2, 6)
    ),
)


def _generate_mentions(rng: random.Random) -> list[Example]:
    """Generate the first mention of a random value, followed by any repeats."""
    kind = rng.choice(("name", *_VALUE_GENERATORS))
    is_pii = rng.random() < 0.5
    value = _VALUE_GENERATORS[kind](rng)
    variants = [value]
    if kind == "name":
        variants += [
            value,
            value.split()[-1],
            value.split()[-1],
            value.upper(),
            value + "s",
        ]
        variants.append(value.split()[-1].lower())
    templates = [
        rng.choice((_CUE_TEMPLATES if is_pii else _HARD_NEGATIVE_TEMPLATES)[kind])
    ]
    templates += rng.choices(
        ("{}", "{}", "{},", "so. {}"), k=rng.choice((0, 0, 0, 1, 1, 2, 3, 6))
    )
    if kind == "name" and rng.random() < LOWERCASE_FRACTION:
        variants, templates = (
            [text.lower() for text in texts] for texts in (variants, templates)
        )
    mentions = []
    for template in templates:
        variant = rng.choice(variants) if mentions else variants[0]
        start = template.index("{}")
        mentions.append(
            (
                template.format(variant),
                [Span(kind, start, start + len(variant))] * is_pii,
            )
        )
    return mentions


def _generate_example(background: str, rng: random.Random) -> Example:
    insertions = [
        mention
        for _ in range(VALUES_PER_EXAMPLE)
        for mention in _generate_mentions(rng)
    ]
    insertions += [
        (generate(rng), []) for generate in rng.sample(_UNCUED_GENERATORS, 3)
    ]
    rng.shuffle(insertions)
    while len(segments := re.split(r"(?<=[a-z]) (?=[a-z])", background)) <= len(
        insertions
    ):
        background += f"\n{_FILLER_TEXT}"
    insertion_by_index = dict(
        zip(
            rng.sample(range(1, len(segments)), len(insertions)),
            insertions,
            strict=True,
        )
    )

    text, spans = "", []
    for index, segment in enumerate(segments):
        credential_spans = [
            Span("secret", *match.span(1)) for match in _CREDENTIAL.finditer(segment)
        ]
        for chunk, chunk_spans in filter(
            None, (insertion_by_index.get(index), (segment, credential_spans))
        ):
            spans += [
                Span(kind, start + len(text), end + len(text))
                for kind, start, end in chunk_spans
            ]
            text += chunk + " "
    return text, spans + pattern_spans(text)


def generate_weak_examples(backgrounds: Sequence[str], seed: int) -> list[Example]:
    """Generate weakly labelled examples from each background text and a filler text.

    Texts are reused to reach at least ``MIN_EXAMPLES``, even if ``backgrounds`` is empty.
    """
    rng = random.Random(seed)
    texts = [*backgrounds, _FILLER_TEXT]
    return [
        _generate_example(texts[i % len(texts)], rng)
        for i in range(max(len(texts), MIN_EXAMPLES))
    ]
