"""Synthetic labelled texts for training the secret tagger.

Real secrets can't be collected for training. Random strings in common credential formats are
inserted into corpus snippets instead, along with similar-looking non-secrets as hard negatives.
"""

import random
import string

Example = tuple[str, list[tuple[int, int]]]

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
# Credential prefixes used by popular services, and common variable names for credentials.
_TOKEN_PREFIXES = ["ghp_", "gho_", "ghs_", "hf_", "npm_", "whsec_", "glpat-"]
_KEY_PREFIXES = ["sk-", "sk-proj-", "sk_live_", "sk_test_", "rk_live_"]
_SECRET_NAMES = """
    token secret api_key apiKey API_KEY access_token accessToken auth_token client_secret
    clientSecret SECRET_KEY secretKey private_key access_key credentials X-Api-Key AUTH TOKEN
""".split()
_PASSWORD_NAMES = (
    "password PASSWORD passwd pwd DB_PASS db_password passphrase Passwort".split()
)
_NON_SECRET_NAMES = """
    commit sha256 md5 checksum etag request_id uuid version build host name path
""".split()
_PLACEHOLDERS = """
    ${API_KEY} <your-token> YOUR_API_KEY os.environ["TOKEN"] process.env.SECRET None null true
    ******** config.password self.token getenv("KEY") $PASSWORD {{secret}} example
""".split()
_ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "{} = {}",
    "--{}={}",
]
_PLAIN_WORDS = """
    the of and to in is for with that this user service request value result update account server
    page data settings function return import class internationalization Configuration
    getElementById parseRequestHeaders XMLHttpRequest utf8 base64 python3 MAX_RETRY_COUNT
""".split()
_CUE_PHRASES = [
    "the password is too short",
    "a token of thanks",
    "the key is under",
    "secret garden",
    "basic understanding",
    "the bearer of",
    "Password reset instructions",
    "key: value",
    "pass through",
    "live test",
]


def generate_secret_examples(
    snippets: list[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate texts with secret spans in code points. The snippets must not contain secrets."""
    generator = _ExampleGenerator(
        random.Random(seed), [words for words in map(str.split, snippets) if words]
    )
    return [generator.example() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, rng: random.Random, snippets: list[list[str]]):
        self._rng, self._snippets = rng, snippets

    def example(self) -> Example:
        rng = self._rng
        before = self._prose(rng.randrange(8))
        after = self._prose(rng.randrange(6))
        prefix, secret, suffix = (
            self._secret() if rng.random() < 0.45 else (self._decoy(), "", "")
        )
        prefix = before + rng.choice("  \n") + prefix
        suffix += rng.choice([" ", " ", "\n", ". ", "!! "]) + after
        return prefix + secret + suffix, (
            [(len(prefix), len(prefix + secret))] if secret else []
        )

    def _secret(self) -> tuple[str, str, str]:
        """Generate a secret and its surrounding text as ``(prefix, secret, suffix)``."""
        rng = self._rng
        assignment = rng.choice(_ASSIGNMENT_TEMPLATES)
        scheme = rng.choice(["postgres", "mysql", "redis", "https"])
        template, generate_secret = rng.choice(
            [
                ("{}", self._branded),
                ("{}", self._branded),
                ("{}", lambda: self._random(_ALPHANUMERIC, 28, 60)),
                (assignment.format(self._word(), "{}"), self._branded),
                (assignment.format(rng.choice(_SECRET_NAMES), "{}"), self._opaque),
                (
                    assignment.format(
                        rng.choice(_SECRET_NAMES + _PASSWORD_NAMES), "{}"
                    ),
                    self._opaque,
                ),
                (assignment.format(rng.choice(_SECRET_NAMES), "{}"), self._branded),
                (assignment.format(rng.choice(_PASSWORD_NAMES), "{}"), self._password),
                (
                    f"the {rng.choice(['password', 'passphrase', 'token', 'key'])} is {{}}",
                    self._password,
                ),
                (
                    f"Authorization: {rng.choice(['Bearer', 'Basic'])} {{}}",
                    self._opaque,
                ),
                (
                    f"{scheme}://{self._word()}:{{}}@{self._word()}.example.com/{self._word()}",
                    self._password,
                ),
            ]
        )
        prefix, _, suffix = template.partition("{}")
        return prefix, generate_secret(), suffix

    def _branded(self) -> str:
        choice, rand_str = self._rng.choice, self._random
        return choice(
            [
                choice(["AKIA", "ASIA"])
                + rand_str(string.ascii_uppercase + string.digits, 16),
                choice(_TOKEN_PREFIXES) + rand_str(_ALPHANUMERIC, 20, 40),
                choice(_KEY_PREFIXES) + rand_str(_ALPHANUMERIC, 24, 48),
                f"xox{choice('bp')}-{rand_str(string.digits, 10, 13)}-{rand_str(_ALPHANUMERIC, 24)}",
                "AIza" + rand_str(_ALPHANUMERIC + "-_", 35),
                ".".join(
                    prefix + rand_str(_ALPHANUMERIC, 20, 50)
                    for prefix in (choice(["eyJh", "eyJ0"]), "eyJ", "")
                ),
            ]
        )

    def _opaque(self) -> str:
        alphabet = self._rng.choice(
            [
                _HEX,
                _HEX.upper(),
                _ALPHANUMERIC,
                _ALPHANUMERIC + "+/",
                _ALPHANUMERIC + "-_",
            ]
        )
        padding = "=" * self._rng.randrange(3) if "+" in alphabet else ""
        return self._rng.choice(_HEX[:10]) + self._random(alphabet, 15, 63) + padding

    def _password(self) -> str:
        digits = self._random(string.digits, 1, 4)
        capitalized = (
            self._word().capitalize()
            + digits
            + self._rng.choice(["", "", "!", "#x", "_Z"])
        )
        return self._rng.choice(
            [
                capitalized,
                self._word() + digits,
                self._random(_ALPHANUMERIC, 7, 18) + digits,
            ]
        )

    def _decoy(self) -> str:
        rng, rand_str = self._rng, self._random
        non_secret = rng.choice(
            [
                rand_str(
                    rng.choice([_HEX, _HEX.upper()]), rng.choice([7, 18, 32, 40, 64])
                ),
                "-".join(rand_str(_HEX, size) for size in (8, 4, 4, 4, 12)),
                ".".join(
                    rand_str(string.digits, 1, 3) for _ in range(rng.choice([3, 4]))
                ),
                rand_str(string.digits, 2, 19),
                f"+1 ({rand_str(string.digits, 3)}) 555-{rand_str(string.digits, 4)}",
                f"{self._word()}.{rand_str(string.digits, 2)}@mail{rand_str(string.digits, 1)}.example.com",
                f"https://{self._word()}.example.com{rng.choice(['', ':8080'])}/docs?page=2",
                f"20{rand_str(string.digits, 2)}-03-17T12:{rand_str(string.digits, 2)}:00Z",
                "".join(self._word().capitalize() for _ in range(rng.randrange(1, 6))),
            ]
        )
        assignment = rng.choice(_ASSIGNMENT_TEMPLATES)
        return rng.choice(
            [
                non_secret,
                non_secret,
                assignment.format(
                    rng.choice([*_NON_SECRET_NAMES, self._word()]), non_secret
                ),
                assignment.format(
                    rng.choice(_SECRET_NAMES + _PASSWORD_NAMES),
                    rng.choice(_PLACEHOLDERS),
                ),
                rng.choice(_CUE_PHRASES),
                rng.choice([str, str.upper, str.title])(self._prose(20)),
            ]
        )

    def _prose(self, max_words: int) -> str:
        if not self._snippets or self._rng.random() < 0.2:
            return " ".join(self._word() for _ in range(max_words))
        words = self._rng.choice(self._snippets)
        start = self._rng.randrange(len(words))
        return " ".join(words[start : start + max_words])

    def _word(self) -> str:
        return self._rng.choice(_PLAIN_WORDS)

    def _random(self, alphabet: str, min_len: int, max_len: int = 0) -> str:
        return "".join(
            self._rng.choices(
                alphabet, k=self._rng.randint(min_len, max(min_len, max_len))
            )
        )
