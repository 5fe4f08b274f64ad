"""Generate synthetic training examples for the secret tagger.

Real credentials are too rare and too sensitive to label. Instead, random ones are generated in
common formats and contexts and injected into corpus passages, along with hard negatives.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from coverbook.llm.secret_patterns import CRF_KIND, Span, find_pattern_spans

# In the formats below, ``<alphabet:min_len-max_len>`` is a random string, ``<word>`` a random word.
ALPHABETS = {
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "hex": "0123456789abcdef",
    "digits": string.digits,
    "sign": "!#$%&*",
}

# Formats that are credentials regardless of context.
KEY_FORMATS = (
    "ghp_<alnum:36-36>",
    "gho_<alnum:36-36>",
    "glpat-<alnum:20-20>",
    "xoxb-<digits:11-13>-<digits:11-13>-<alnum:24-24>",
    "xoxp-<digits:11-13>-<alnum:24-32>",
    "sk_live_<alnum:24-32>",
    "sk-<alnum:32-48>",
    "npm_<alnum:36-36>",
    "hf_<alnum:34-34>",
    "AIza<urlsafe:34-34><alnum:1-1>",
    "eyJ<alnum:17-33>.eyJ<alnum:30-70>.<urlsafe:42-42><alnum:1-1>",
    "<alnum:32-48>",
)

# Formats that are credentials only within one of the context templates.
VALUE_FORMATS = (
    "<alnum:8-28>",
    "<lower:10-32>",
    "<upper:16-24>",
    "<hex:16-23>",
    "<alnum:1-1><base64:20-42><alnum:1-1>",
    "<word><digits:1-4>",
    "<alnum:3-7><sign:1-1><alnum:3-7>",
)
CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "the password is {}",
    "my passphrase is '{}'",
    "pwd={}",
    "DB_PASS={}",
    "passphrase: {}",
    'access_key = "{}"',
    "SECRET_ACCESS_KEY={}",
    '"private_key": "{}"',
    "x-api-key: {}",
    "credentials: {}",
    'auth = "{}"',
    "--password {}",
    "<word>://<word>:{}@<word>.example.com",
)
KEY_BLOCK_FORMAT = "<alnum:1-1><base64:63-63>\n<base64:64-64>\n<base64:9-50><alnum:1-1>"
KEY_BLOCK_TEMPLATE = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"

HARD_NEGATIVE_FORMATS = (
    "<digits:1-19>",
    "<word>.<digits:1-3>@<word><digits:0-1>.example.com",
    "<digits:1-3>.<digits:1-3>.<digits:1-3>.<digits:1-3>",
    "+<digits:1-2> (<digits:3-3>) <digits:3-3>-<digits:4-4>",
    "<digits:4-4>-<digits:2-2>-<digits:2-2>T<digits:2-2>:<digits:2-2>:<digits:2-2>Z",
    "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "https://<word>.example.com/<word>/<digits:2-6>?<word>=<word>",
    "commit <hex:7-12>",
    "request_id=<lower:8-16>",
    "order <upper:6-12>",
    'version = "<digits:1-2>.<digits:1-2>.<digits:1-2>"',
    "port: <digits:2-5>",
    "user=<word><digits:0-3>",
    '"name": "<word>"',
    "<word> = <word>",
    "<word>: <word>",
    "<word>_<word>(<word><digits:0-2>)",
    "<word><Word><Word><Word>",
    "<word><word><word><word>",
    "<word><digits:1-4>",
    "<WORD><sign:1-3> <WORD><WORD>",
    "<upper:2-4>-<upper:2-4> <digits:1-1>.<digits:1-1>",
    "the password is <word>",
    "<word> password <word>",
    "<word> token <word>",
    "the secret <word>",
    "private key <word>",
    "the key is <word>",
    "basic <word>",
)

_FIELD_PATTERN = re.compile(r"<(\w+)(?::(\d+)-(\d+))?>")
_CASES = {"word": str.lower, "Word": str.title, "WORD": str.upper}

# Fallback in case the corpus contains no words.
_DEFAULT_PASSAGE = (
    "A few plain words, as they might stand in any note. Nothing here is hidden."
)


def generate_training_examples(
    passages: Sequence[str], n_examples: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with the spans of their injected secrets and any pattern matches."""
    rng = Random(0)
    passages = [*passages, _DEFAULT_PASSAGE]
    words = sorted(set(re.findall(r"\b[A-Za-z]{2,12}\b", " ".join(passages))))

    def fill_field(field: re.Match) -> str:
        if field[1] in _CASES:
            return _CASES[field[1]](rng.choice(words))
        length = rng.randint(int(field[2]), int(field[3]))
        return "".join(rng.choices(ALPHABETS[field[1]], k=length))

    for i in range(n_examples):
        parts = passages[i % len(passages)].split(" ")
        for fmt in rng.choices(HARD_NEGATIVE_FORMATS, k=rng.randint(0, 3)):
            parts.insert(
                rng.randint(0, len(parts)), _FIELD_PATTERN.sub(fill_field, fmt)
            )
        injected_spans = []
        if rng.random() < 0.6:
            template, fmt = _choose_secret(rng)
            prefix, suffix = _FIELD_PATTERN.sub(fill_field, template).split("{}")
            secret, position = _FIELD_PATTERN.sub(fill_field, fmt), rng.randint(
                0, len(parts)
            )
            start = sum(len(part) + 1 for part in parts[:position]) + len(prefix)
            parts.insert(
                position, prefix + secret + suffix + rng.choice(["", "", ".", ","])
            )
            injected_spans = [Span(CRF_KIND, start, start + len(secret))]
        text = "".join(part + rng.choice("       \n") for part in parts)
        yield text, injected_spans + find_pattern_spans(text)


def _choose_secret(rng: Random) -> tuple[str, str]:
    """Choose a random context template and secret format."""
    choices = [
        (rng.choice(CONTEXT_TEMPLATES), rng.choice(VALUE_FORMATS)),
        (rng.choice(CONTEXT_TEMPLATES), rng.choice(KEY_FORMATS)),
        (rng.choice(["{}", '"{}"', "<word>={}"]), rng.choice(KEY_FORMATS)),
        (KEY_BLOCK_TEMPLATE, KEY_BLOCK_FORMAT),
    ]
    return rng.choices(choices, weights=[10, 2, 7, 1])[0]
