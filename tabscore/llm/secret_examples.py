"""Synthetic training data for the secret tagger.

Real secrets are too rare and too sensitive to label. Instead, random strings in common credential formats
are injected into corpus passages, synthetic config files and synthetic source code, alongside hard negatives
(harmless values that resemble secrets). None of them is a working credential.
"""

from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits
# Config key names for secrets and non-secrets, followed by assignment templates.
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "auth_token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "credentials",
    "auth",
)
_NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "port",
    "version",
    "path",
    "title",
    "id",
    "date",
    "timeout",
    "email",
    "url",
    "mode",
)
_ASSIGNMENT_TEMPLATES = (
    ("{} = ", ""),
    ("{}=", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ('{}="', '"'),
    ("{} = '", "'"),
    ('"{}": "', '",'),
)
_SECRET_CONTEXTS = (
    ("Authorization: Bearer ", ""),
    ("the password is ", ""),
    ("use the key ", ""),
    ("https://admin:", "@example.org/"),
)
# Assignments in prose, where only the name distinguishes a password from a version or a username.
_SENTENCE_TEMPLATES = (
    ("the {} is ", ""),
    ("my {} is ", ""),
    ("your {} is ", "."),
    ("the {} was ", ","),
)
# Separators between identifiers and literals in source code.
_CODE_SEPARATORS = (
    " ",
    " ",
    ".",
    ", ",
    "(",
    ")",
    "()",
    "), ",
    " = ",
    "=",
    ": ",
    "[",
    "]",
    " == ",
    " + ",
    " | ",
    "('",
    "')",
    "', '",
    '("',
    '")',
    '": "',
    "': '",
    " = '",
    ' = "',
    ", *",
    "->",
    "::",
    "; ",
    " {",
    "}",
    "<",
    ">",
    " `",
    "` ",
)
# Publicly documented prefixes of access keys and tokens.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "npm_",
    "hf_",
    "AIza",
)


def generate_labelled_passage(
    passage: str, rng: Random
) -> tuple[str, list[tuple[int, int]]]:
    """Return a training text and the spans of its injected secrets.

    The text is either ``passage`` with secrets or hard negatives inserted, a synthetic config file, or synthetic code.
    """
    words = passage.split(" ")
    if (draw := rng.random()) < 0.25:
        entries = [_random_code_line(words, rng) for _ in range(rng.randint(2, 8))]
        separator = "\n"
    elif draw < 0.45:
        entries = [
            _random_entry(words, rng, assigned=True) for _ in range(rng.randint(1, 6))
        ]
        separator = "\n"
    else:
        entries = [(word, "", "") for word in words]
        separator = " "
        for _ in range(rng.randint(1, 2)):
            entries.insert(
                rng.randint(0, len(entries)),
                _random_entry(words, rng, assigned=rng.random() < 0.4),
            )
    text, spans = "", []
    for prefix, secret, suffix in entries:
        if secret:
            spans.append((len(text + prefix), len(text + prefix + secret)))
        text += prefix + secret + suffix + separator
    return text[:-1], spans


def generate_filler_passage(rng: Random) -> str:
    """Generate a passage of random words to supplement a corpus with too few passages."""
    words = [
        _random_word(rng) + rng.choice(["", "", "", "", ",", "."])
        for _ in range(rng.randint(3, 30))
    ]
    return " ".join(word.title() if rng.random() < 0.15 else word for word in words)


def _random_entry(
    words: list[str], rng: Random, assigned: bool
) -> tuple[str, str, str]:
    """Generate a ``(prefix, secret, suffix)`` tuple. The secret is empty for a hard negative."""
    prefix, suffix = (
        rng.choice(_ASSIGNMENT_TEMPLATES)
        if assigned
        else ("", rng.choice(["", "", ".", ","]))
    )
    if not assigned and rng.random() < 0.25:
        prefix, suffix = rng.choice(_SENTENCE_TEMPLATES)
    apply_case = rng.choice([str.lower, str.lower, str.upper, str.title])
    if rng.random() < 0.55:
        return (
            prefix.format(
                apply_case(rng.choice([*_NON_SECRET_NAMES, _random_word(rng)]))
            )
            + _random_hard_negative(words, rng),
            "",
            suffix,
        )
    if not assigned and rng.random() < 0.3:
        prefix, suffix = rng.choice(_SECRET_CONTEXTS)
    if prefix and rng.random() < 0.4:
        return (
            prefix.format(apply_case(rng.choice(_SECRET_NAMES))),
            _random_password(rng),
            suffix,
        )
    return (
        prefix.format(apply_case(rng.choice([*_SECRET_NAMES, _random_word(rng)]))),
        _random_key(rng),
        suffix,
    )


def _random_code_line(words: list[str], rng: Random) -> tuple[str, str, str]:
    """Generate an indented line: identifiers and literals with an optional key, or occasionally a :func:`_random_entry`."""
    indent = " " * rng.choice([0, 2, 4, 4, 8, 12, rng.randrange(40)])
    if rng.random() < 0.2:
        prefix, secret, suffix = _random_entry(words, rng, assigned=True)
        return indent + prefix, secret, suffix
    separators = [
        *_CODE_SEPARATORS,
        rng.choice(["", "'", ",", ")"])
        + " " * rng.randint(1, 8)
        + rng.choice(["# ", "#  ", "// "]),
    ]
    line = indent + "".join(
        _random_code_term(rng) + rng.choice(separators)
        for _ in range(rng.randint(1, 5))
    )
    return (
        (line, _random_key(rng), rng.choice(separators))
        if rng.random() < 0.15
        else (line, "", "")
    )


def _random_code_term(rng: Random) -> str:
    """Generate an identifier or literal. Identifiers mix cases and digits like keys, but with far fewer transitions."""

    def random_part() -> str:
        acronym = _random_string(rng, ascii_uppercase, 2, 4)
        number = _random_string(rng, digits, 1, 3)
        return rng.choice([_random_word(rng).title()] * 4 + [acronym]) + rng.choice(
            [""] * 5 + [number, f"v{number[0]}"]
        )

    parts = [random_part() for _ in range(rng.randint(1, 4))]
    apply_case = rng.choice([str.upper, str.lower])
    generators = (
        lambda: _random_word(rng),
        lambda: "".join(parts),
        lambda: _random_word(rng) + "".join(parts),
        lambda: rng.choice(["", "", "_"])
        + rng.choice([apply_case, str])("_".join(parts)),
        lambda: apply_case("_".join(parts)),
        lambda: rng.choice(["0x", "\\x", "\\u", "\\U", "#"])
        + apply_case(_random_string(rng, _HEX, 2, 8)),
    )
    return rng.choice(generators)()


def _random_key(rng: Random) -> str:
    """Generate an API key or token that is identifiable by its format alone."""
    generators = (
        lambda: rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        lambda: "".join(f"{_random_word(rng)[:4]}_" for _ in range(rng.randint(1, 2)))
        + _random_string(rng, _ALPHANUMERIC, 20, 40),
        lambda: rng.choice(["AKIA", "ASIA"])
        + _random_string(rng, ascii_uppercase + digits, 16, 16),
        lambda: _random_string(rng, _HEX, 32, 64),
        lambda: _random_string(rng, _ALPHANUMERIC, 20, 64),
        lambda: _random_string(
            rng, _ALPHANUMERIC + rng.choice(["+/", "-_"]), 32, 64
        ).strip("+/-_"),
        lambda: "eyJ"
        + ".".join(_random_string(rng, _ALPHANUMERIC, 16, 44) for _ in range(3)),
        lambda: f"xox{rng.choice('bp')}-{_random_string(rng, digits, 10, 13)}-{_random_string(rng, _ALPHANUMERIC, 24, 24)}",
    )
    return rng.choice(generators)()


def _random_password(rng: Random) -> str:
    """Generate a short password that is identifiable only from its context."""
    second_word = (
        rng.choice(["", "", "!", "#", "_", "-"]) + _random_word(rng)
        if rng.random() < 0.7
        else ""
    )
    password = (
        _random_word(rng).title() + second_word + _random_string(rng, digits, 1, 4)
    )
    password += (
        rng.choice("!#$%&*") + _random_string(rng, digits, 1, 2)
        if rng.random() < 0.2
        else ""
    )
    return rng.choice(
        [password, password.lower(), _random_string(rng, _ALPHANUMERIC, 8, 20)]
    )


def _random_hard_negative(words: list[str], rng: Random) -> str:
    def fill_digits(pattern: str) -> str:
        return "".join(rng.choice(digits) if char == "0" else char for char in pattern)

    apply_case = rng.choice([str.upper, str.lower, str.title])
    generators = (
        lambda: rng.choice(words),
        lambda: _random_string(rng, digits, 1, 19),
        lambda: fill_digits(
            rng.choice(
                [
                    "+1 (000) 000-0000",
                    "000-000-0000",
                    "2000-00-00",
                    "00:00:00",
                    "v0.00.0",
                    "0.0",
                ]
            )
        ),
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: fill_digits(
            f"{_random_word(rng)}{rng.choice(['', '.00', '00'])}@{_random_word(rng)}{rng.choice(['', '0'])}.example.com"
        ),
        lambda: f"https://{_random_word(rng)}.example.org/{_random_word(rng)}/{rng.randrange(10**5)}-{_random_word(rng)}.html",
        lambda: f"https://example.com/{_random_word(rng)}?{rng.choice(ascii_lowercase)}={_random_string(rng, _ALPHANUMERIC, 6, 12)}",
        lambda: "-".join(
            _random_string(rng, _HEX, length, length) for length in (8, 4, 4, 4, 12)
        ),
        lambda: _random_string(rng, _HEX, 6, 12),
        lambda: _random_word(rng)
        + "".join(_random_word(rng).title() for _ in range(rng.randint(1, 3))),
        lambda: apply_case(
            rng.choice("_-/.").join(_random_word(rng) for _ in range(rng.randint(2, 4)))
        ),
        lambda: apply_case(_random_string(rng, ascii_lowercase, 12, 50)),
        lambda: apply_case(_random_word(rng) + _random_string(rng, digits, 1, 4)),
    )
    return rng.choice(generators)()


def _random_word(rng: Random) -> str:
    return _random_string(rng, ascii_lowercase, 2, 9)


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
