"""Synthetic labelled passages for training a secret tagger. All credentials are randomly generated."""

import string
from collections.abc import Iterator, Sequence
from random import Random

from clickwake.llm.secret_features import NON_SECRET_WORDS, SECRET_WORDS

# A text and the code point ranges of its secrets.
Example = tuple[str, Sequence[tuple[int, int]]]

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Common access token formats as (prefix, alphabet, length after the prefix).
_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 40),
    ("", _ALPHANUMERIC, 32),
    ("", _BASE64, 40),
)

_STATEMENTS = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}'",
    "{name}: {value}",
    '"{name}": "{value}",',
    "--{name} {value}",
    "{name} {value}",
    "the {name} is {value}",
    "my {name} was {value}.",
)

_PROSE = (
    "Please reset your password before Monday, and keep the key under the mat. It is no secret that this token of our "
    "gratitude was well-deserved; authorization requirements (see RFC 6749) are BASIC knowledge! The password is "
    "wrong. Internationalization took 12 months, didn't it? Die Schlüsselübergabe est prévue mañana. Key: value pairs "
    "follow."
)


def generate_synthetic_examples(
    count: int, background_texts: Sequence[str] = (), seed: int = 0
) -> Iterator[Example]:
    """Generate credentials and hard negatives, embedded in config snippets or in the given secret-free texts."""
    rng = Random(seed)
    word_lists = [words for text in background_texts if (words := text.split())]

    def sample_context() -> str:
        words = (
            rng.choice(word_lists)
            if word_lists and rng.random() < 0.6
            else _PROSE.split()
        )
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.choice((0, 2, 4, 8, 16))])

    for _ in range(count):
        is_prose = rng.random() < 0.7
        text, spans = sample_context() + " " if is_prose else "", []
        for _ in range(1 if is_prose else 3):
            is_secret = rng.random() < 0.5
            prefix, value, suffix = (
                _generate_secret_statement(rng)
                if is_secret
                else _generate_non_secret_statement(rng)
            )
            if is_secret:
                spans.append((len(text + prefix), len(text + prefix + value)))
            text += (
                prefix + value + suffix + (" " + sample_context() if is_prose else "\n")
            )
        yield text, spans


def _generate_secret_statement(rng: Random) -> tuple[str, str, str]:
    prefix, alphabet, length = rng.choice(_TOKEN_FORMATS)
    token = (
        prefix
        + _random_string(rng, alphabet, length - 1)
        + rng.choice(string.ascii_uppercase)
    )
    jwt = ".".join(
        start + _random_string(rng, _ALPHANUMERIC, rng.randint(16, 40))
        for start in ("eyJ", "eyJ", "")
    )
    if rng.random() < 0.35:
        return (
            "",
            rng.choice((token, token, token, token, jwt)),
            rng.choice(("", "", "", ".", ",")),
        )
    # These values can only be identified as secrets by the name they are assigned to.
    digest = _random_string(rng, _HEX, rng.randint(12, 40))
    base64_value = _random_string(rng, _BASE64, rng.randint(20, 40)) + rng.choice(
        ("=", "==")
    )
    password = _random_string(rng, _ALPHANUMERIC, 4) + _random_string(
        rng, _ALPHANUMERIC + "!@#$%&*", rng.randint(2, 9)
    )
    value = rng.choice(
        (token, jwt, digest, digest, base64_value, password + "7", password + "4x")
    )
    return _format_statement(rng, rng.choice(SECRET_WORDS), value)


def _generate_non_secret_statement(rng: Random) -> tuple[str, str, str]:
    def random_digits(*lengths: int) -> list[str]:
        return [_random_string(rng, string.digits, length) for length in lengths]

    def random_word() -> str:
        return _random_string(rng, string.ascii_lowercase, rng.randint(3, 12))

    if rng.random() < 0.15:
        placeholder = rng.choice(
            (
                random_word(),
                random_word(),
                "********",
                f"<{random_word()}>",
                f"${{{random_word().upper()}}}",
                "None",
            )
        )
        return _format_statement(rng, rng.choice(SECRET_WORDS), placeholder)
    value = rng.choice(
        (
            *random_digits(16, rng.randint(1, 24)),
            "-".join(random_digits(4, 2, 2)),
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            "+1 ({}) {}-{}".format(*random_digits(3, 3, 4)),
            "-".join(_random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)),
            _random_string(rng, _HEX, rng.randint(6, 12)),
            f"{random_word()}.{rng.randrange(100)}@{random_word()}{rng.randrange(10)}.example.com",
            f"https://{random_word()}.example.org/{random_word()}/{random_word()}{rng.randrange(100)}.html",
            random_word()
            + "".join(random_word().title() for _ in range(rng.randint(1, 3))),
            f"{random_word()}_{random_word()}".upper(),
            f"{random_word()}{rng.randrange(1000)}",
        )
    )
    if rng.random() < 0.5:
        return "", value, ""
    return _format_statement(
        rng, rng.choice((random_word(), rng.choice(NON_SECRET_WORDS))), value
    )


def _format_statement(rng: Random, name: str, value: str) -> tuple[str, str, str]:
    name = rng.choice(("", "", "", "db_", "api_", "access-")) + name
    prefix, _, suffix = rng.choice(_STATEMENTS).partition("{value}")
    return (
        prefix.format(name=rng.choice((name, name, name.upper(), name.title()))),
        value,
        suffix,
    )


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
