"""Detect personally identifiable information (PII) in text and generate surrogates of the same type and format."""

import random
import string
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender, and common family names by script.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "Alice Anna Camille Carmen Elena Elizabeth Emma Jane Jennifer Julia Laura Lucía Maria Marie "
    "Mary Olivia Sabine Sarah Sophie Susan Ursula",
    (
        "LATIN",
        "male",
    ): "Carlos Daniel David François Hans Jacques James Javier John José Juan Jürgen Klaus Michael "
    "Paul Peter Pierre Richard Robert Thomas William",
    ("CYRILLIC", "female"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("CJK", "female"): "花子 恵子 陽子 裕子 美咲 直美 明美 由美",
    ("CJK", "male"): "太郎 一郎 健太 翔太 大輔 拓也 達也 和夫",
}
FAMILY_NAMES = {
    "LATIN": "Becker Bernard Brown Dubois Fischer García Johnson López Martin Miller Moreau Müller Romero Smith Taylor",
    "CYRILLIC": "Волков Иванов Козлов Кузнецов Морозов Петров Смирнов Соколов",
    "CJK": "佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村 小林 加藤",
}
# Titles, grouped by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Madame Mme Frau Señora Sra",
    "male": "Mr Monsieur Herr Señor Sr",
    "any": "Dr Prof",
}
# Particles that may precede a family name.
_PARTICLES = "da de del den der di du la van von"
# Synthetic name parts by script: syllable onsets and rimes, then female, male and family name suffixes.
_SYNTHETIC_NAME_PARTS = {
    "LATIN": (
        "bdfgklmnprstv",
        "aeiou",
        "lia na rina sa",
        "ro n rik mas",
        "son ler ton rez",
    ),
    "CYRILLIC": ("бвгдзклмнрст", "аеиоу", "на лия рина", "н мир слав", "ров нов лин"),
    "CJK": (
        "安井永加吉久江佐志秀松正千知",
        "川木本見代野里奈",
        "子 美 恵",
        "郎 太 夫",
        "田 山 村",
    ),
}
# Inclusive range of letters used for surrogates in each non-Latin script.
_LETTER_RANGES = {
    "CYRILLIC": "ая",
    "GREEK": "αρ",
    "HEBREW": "את",
    "ARABIC": "اغ",
    "DEVANAGARI": "कन",
    "HIRAGANA": "あん",
    "KATAKANA": "アン",
    "HANGUL": "가힣",
    "CJK": "一龥",
}
# Character range represented by each format mask character. ``f`` and ``F`` represent the hexadecimal letters.
_ALPHABETS = {
    char_range[0]: char_range
    for char_range in ("09", "az", "AZ", *_LETTER_RANGES.values())
} | {"f": "af", "F": "AF"}
# After this many collisions the format has too few unused values, so a surrogate may be longer than its mask.
_FORMAT_PRESERVING_ATTEMPTS = 6


def _regex_alternation(*word_lists: str) -> str:
    return "(?:" + "|".join(" ".join(word_lists).split()) + ")"


_GENDERS = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}
_GENDERS |= {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}
_CAPITALISED = r"(?:[DO]['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?\b"
_UPPERCASE = r"\p{Lu}++(?:['’-]\p{Lu}{2,}+)?\b"
_PARTICLE = _regex_alternation(_PARTICLES)
_TITLE = _regex_alternation(*TITLES.values())
_GIVEN = _regex_alternation(
    *[names for (script, _), names in GIVEN_NAMES.items() if script != "CJK"]
)
_CJK_GIVEN = _regex_alternation(
    GIVEN_NAMES["CJK", "female"], GIVEN_NAMES["CJK", "male"]
)
_CJK_FAMILY = _regex_alternation(FAMILY_NAMES["CJK"])
_NAME_REGEX = regex.compile(
    rf"""\b(?: (?P<title>{_TITLE})\.?[ ](?:(?P<given>{_CAPITALISED})[ ](?=\p{{Lu}}))? | (?P<given>{_GIVEN})[ ] )
      (?: (?P<given>{_GIVEN})[ ] | \p{{Lu}}\.[ ]? ){{0,3}}
      (?:{_PARTICLE}[ ]){{0,2}} (?P<family>{_CAPITALISED})
      (?:[ ](?!{_TITLE}\b|{_GIVEN}\b)(?P<family>{_CAPITALISED}))?
    | (?P<family>{_CJK_FAMILY})(?:\p{{Zs}}?(?P<given>{_CJK_GIVEN})|(?=さん|様|氏))""",
    regex.VERBOSE,
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_STRUCTURED_PII_REGEX = regex.compile(
    rf"""(?<![\w.+%-])(?P<email>[\w.+%-]++@[\w-]++(?:\.[\w-]++)+)
    | (?i:key|secret|token|passw(?:or)?d)["']?\s{{0,3}}[:=]\s{{0,3}}
      (?:["'](?P<secret>[!#-&(-~]{{8,}}+)["'] | (?=[A-Za-z_+/-]*+[0-9])(?P<secret>[A-Za-z0-9_+/-]{{8,}}))
    | (?<![A-Za-z0-9])(?:
        (?:AKIA|gh[opsu]_|sk-|xox[bp]-)(?P<secret>[A-Za-z0-9]{{16,}})
      | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[0-9]{{1,3}})?)
      | (?<![0-9]\.)(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.[0-9])
      | (?P<ipv6>{_HEXTET}(?::{_HEXTET}){{7}})
      | (?P<ipv6>(?:(?:{_HEXTET}:){{2,6}}|fe80:|FE80:)(?::{_HEXTET}){{1,5}})
      | (?<![0-9]\.)(?P<card>[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}})
      | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?:\+[0-9]{{1,3}}[ .-]?)?(?P<phone>(?:\([0-9]{{3}}\)[ ]?|[0-9]{{3}}[.-])[0-9]{{3}}[.-][0-9]{{4}})
      | \+(?:[0-9]{{1,3}}[ .-]|[0-9])(?P<phone>\(?[0-9](?:\)?[ .-]?[0-9]){{6,12}})
      | 0(?=[0-9-]{{11}})(?P<phone>[0-9]{{1,4}}-[0-9]{{1,4}}-[0-9]{{4}})
    )(?![A-Za-z0-9])""",
    regex.VERBOSE,
)
# Cheap prefilters in RE2 syntax. Each matches every text that contains a mention of the corresponding type.
NAME_PREFILTER_PATTERN = (
    rf"(?:{_TITLE}\.?|{_GIVEN}) (?:{_PARTICLE} )*\p{{Lu}}|{_CJK_FAMILY}"
)
STRUCTURED_PII_PREFILTER_PATTERN = r"[0-9@:=_]|AKIA|sk-|xox"


class Mention(NamedTuple):
    """A PII span from character ``start`` to ``end``. ``form`` describes the format that a surrogate must follow."""

    start: int
    end: int
    kind: str
    form: str


def find_mentions(
    text: str, include_structured: bool = True, include_names: bool = True
) -> list[Mention]:
    """Return the non-overlapping PII mentions in ``text``, sorted by position."""
    candidates = [
        *(_find_structured_mentions(text) if include_structured else ()),
        *(_find_name_mentions(text) if include_names else ()),
    ]
    mentions: list[Mention] = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def canonicalize(kind: str, value: str) -> str:
    """Normalize ``value`` so that differently formatted mentions of the same entity compare equal."""
    if kind in ("card", "iban", "phone", "ssn"):
        return "".join(filter(str.isalnum, value))
    if kind == "name":
        return value.casefold()
    return value if kind == "secret" else value.lower()


def match_formatting(kind: str, original: str, surrogate: str) -> str:
    """Apply the separators and letter case of ``original`` to ``surrogate``."""
    if kind in ("card", "iban", "phone", "ssn"):
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if kind == "name":
        return surrogate.upper() if original.isupper() else surrogate
    uppercase_indices = {i for i, char in enumerate(original) if char.isupper()}
    return "".join(
        char.upper() if i in uppercase_indices else char
        for i, char in enumerate(surrogate)
    )


def generate_surrogate(kind: str, form: str, attempt: int, rng: random.Random) -> str:
    """Generate a surrogate of the given ``kind`` and ``form``. Later attempts sample from a larger value space."""
    if kind == "name":
        return _generate_name(*form.split(), attempt, rng)
    extra_digits = max(0, attempt - _FORMAT_PRESERVING_ATTEMPTS)
    if kind == "ip":
        octet_ranges = {1: (1, 9), 2: (10, 99), 3: (100, 255)}
        return ".".join(
            str(rng.randint(*(1, 255) if extra_digits else octet_ranges[len(octet)]))
            for octet in form.split(".")
        )
    mask, _, preserved = form.partition(" ")
    generated = "".join(
        rng.choice(_alphabet_for_mask(mask_char))
        for mask_char in "0" * extra_digits + mask
    )
    if kind == "card":
        payload = preserved + generated[2:]
        return next(
            payload + digit for digit in string.digits if passes_luhn(payload + digit)
        )
    if kind == "iban":
        return f"{preserved}{98 - iban_remainder(f'{preserved}00{generated[4:]}'):02d}{generated[4:]}"
    return generated + preserved


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for match in _STRUCTURED_PII_REGEX.finditer(text):
        kind = match.lastgroup
        value = canonicalize(kind, match[kind])
        # Accept 16-digit numbers even if a typo breaks the checksum; other lengths cause too many false positives.
        if kind == "card" and len(value) != 16 and not passes_luhn(value):
            continue
        if kind == "iban" and iban_remainder(value) != 1:
            continue
        yield Mention(*match.span(kind), kind, _format_mask(kind, value))


def _format_mask(kind: str, value: str) -> str:
    """Map each character to the first character of its alphabet, then append any preserved part after a space."""
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{''.join(map(_char_to_mask, address))} .{tld}"
    if kind in ("secret", "ipv6") and set(value) <= {*string.hexdigits, ":", "-"}:
        return "".join(map(_char_to_mask, value)).replace("a", "f").replace("A", "F")
    preserved_by_kind = {"card": f" {value[:1]}", "iban": f" {value[:2]}"}
    return "".join(map(_char_to_mask, value)) + preserved_by_kind.get(kind, "")


def _detect_script(char: str) -> str:
    return unicodedata.name(char, "LATIN").split()[0]


def _char_to_mask(char: str) -> str:
    if char.isalpha():
        return _LETTER_RANGES.get(_detect_script(char), "A" if char.isupper() else "a")[
            0
        ]
    return "0" if char.isalnum() else char


def _alphabet_for_mask(mask_char: str) -> list[str]:
    """Return the characters that ``mask_char`` represents. Punctuation maps to itself."""
    first, last = _ALPHABETS.get(mask_char, mask_char * 2)
    return [chr(code_point) for code_point in range(ord(first), ord(last) + 1)]


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find full or titled names and yield every occurrence of their parts in ``text``, including in uppercase.

    Middle names and second family names count as parts. Initials and particles do not, and are left unchanged.
    """
    forms = {}
    for match in _NAME_REGEX.finditer(text):
        given_names = match.captures("given")
        gender = next(
            (
                _GENDERS[word]
                for word in (*given_names, match["title"])
                if word in _GENDERS
            ),
            "any",
        )
        script = _detect_script(match["family"][0])
        for family in match.captures("family"):
            # Of the supported scripts, only Cyrillic has gendered family names.
            forms.setdefault(
                family, f"family {script} {'female' if family.endswith('а') else 'any'}"
            )
        forms |= {
            given: f"given {script} {_GENDERS.get(given, gender)}"
            for given in given_names
        }
    if forms:
        forms |= {part.upper(): form for part, form in forms.items()}
        for match in regex.finditer(
            rf"\b(?:{_CAPITALISED}|{_UPPERCASE})|{_CJK_FAMILY}|{_CJK_GIVEN}", text
        ):
            if match[0] in forms:
                yield Mention(*match.span(), "name", forms[match[0]])


def _generate_name(
    part: str, script: str, gender: str, attempt: int, rng: random.Random
) -> str:
    script = script if script in _SYNTHETIC_NAME_PARTS else "LATIN"
    onsets, rimes, female_suffixes, male_suffixes, family_suffixes = (
        _SYNTHETIC_NAME_PARTS[script]
    )
    if part == "family":
        common_names = FAMILY_NAMES[script]
        suffixes = family_suffixes
    else:
        gender = rng.choice(["female", "male"]) if gender == "any" else gender
        common_names = GIVEN_NAMES[script, gender]
        suffixes = female_suffixes if gender == "female" else male_suffixes
    stem = "".join(rng.choice(onsets) + rng.choice(rimes) for _ in range(attempt))
    name = (
        stem + rng.choice((suffixes if attempt else common_names).split())
    ).capitalize()
    return name + "а" if (part, gender) == ("family", "female") else name
