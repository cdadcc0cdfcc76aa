"""English Porter2 (Snowball) stemmer for a single lowercased token.

This is the per-token helper behind the stemming jobs; Spark distributes the
texts and tokens, this module only maps one token to its stem.  It follows the
published Snowball English algorithm (Porter, "The English (Porter2) stemming
algorithm", snowballstem.org), with regions R1/R2 kept as positions fixed at the
start, as the Snowball reference implementation does.
"""

from __future__ import annotations

from functools import lru_cache

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = frozenset("cdeghkmnrt")

# Words the algorithm treats as exceptions, with their fixed stems.  The
# inflected forms of the post-step-1a invariants are listed too, so that
# e.g. "proceeding" stems to "proceed" like "proceed" itself.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
    "inning": "inning", "innings": "inning", "outing": "outing", "outings": "outing",
    "canning": "canning", "cannings": "canning", "herring": "herring",
    "herrings": "herring", "earring": "earring", "earrings": "earring",
    "proceed": "proceed", "proceeds": "proceed", "proceeded": "proceed",
    "proceeding": "proceed", "exceed": "exceed", "exceeds": "exceed",
    "exceeded": "exceed", "exceeding": "exceed", "succeed": "succeed",
    "succeeds": "succeed", "succeeded": "succeed", "succeeding": "succeed",
}

# Suffix tables of steps 2-4, longest first so the first hit is the longest.
STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"),
    ("ousli", "ous"), ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"),
    ("anci", "ance"), ("abli", "able"), ("izer", "ize"), ("ator", "ate"),
    ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
)
STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"),
    ("iciti", "ic"), ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate",
    "iti", "ous", "ive", "ize", "ion", "al", "er", "ic",
)


def _region_start(word: str, start: int) -> int:
    """Position after the first non-vowel that follows a vowel, from ``start``."""
    for i in range(start + 1, len(word)):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            return i + 1
    return len(word)


def _short_syllable_end(word: str) -> bool:
    """True if ``word`` ends with a short syllable."""
    n = len(word)
    if n >= 3:
        return (word[-3] not in VOWELS and word[-2] in VOWELS
                and word[-1] not in VOWELS and word[-1] not in "wxY")
    return n == 2 and word[0] in VOWELS and word[1] not in VOWELS


def _step1b(word: str, p1: int) -> str:
    for suffix in ("eedly", "ingly", "edly", "eed", "ing", "ed"):
        if not word.endswith(suffix):
            continue
        stem = word[: -len(suffix)]
        if suffix in ("eed", "eedly"):
            return stem + "ee" if len(stem) >= p1 else word
        if not any(c in VOWELS for c in stem):
            return word
        if stem.endswith(("at", "bl", "iz")):
            return stem + "e"
        if stem.endswith(DOUBLES):
            return stem[:-1]
        if len(stem) <= p1 and _short_syllable_end(stem):
            return stem + "e"
        return stem
    return word


def stem(token: str) -> str:
    """Porter2 stem of one token; the token is lowercased first."""
    word = token.lower()
    if len(word) <= 2:
        return word
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    word = word.replace("’", "'").replace("‘", "'").replace("‛", "'")
    if word.startswith("'"):
        word = word[1:]
    if not word:
        return word
    chars = list(word)
    if chars[0] == "y":
        chars[0] = "Y"
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in VOWELS:
            chars[i] = "Y"
    word = "".join(chars)

    if word.startswith(("gener", "arsen")):
        p1 = 5
    elif word.startswith("commun"):
        p1 = 6
    else:
        p1 = _region_start(word, 0)
    p2 = _region_start(word, p1)

    # Step 0: possessive endings.
    for suffix in ("'s'", "'s", "'"):
        if word.endswith(suffix):
            word = word[: -len(suffix)]
            break

    # Step 1a: plural endings.
    if word.endswith("sses"):
        word = word[:-2]
    elif word.endswith(("ied", "ies")):
        word = word[:-2] if len(word) > 4 else word[:-1]
    elif word.endswith(("us", "ss")):
        pass
    elif word.endswith("s"):
        if any(c in VOWELS for c in word[:-2]):
            word = word[:-1]

    if word in ("inning", "outing", "canning", "herring", "earring",
                "proceed", "exceed", "succeed"):
        return word

    word = _step1b(word, p1)

    # Step 1c: final y after a non-vowel that is not the first letter.
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    # Step 2.
    for suffix, repl in STEP2:
        if word.endswith(suffix):
            if len(word) - len(suffix) >= p1:
                if suffix == "ogi":
                    if len(word) >= 4 and word[-4] == "l":
                        word = word[:-1]
                elif suffix == "li":
                    if len(word) >= 3 and word[-3] in LI_ENDINGS:
                        word = word[:-2]
                else:
                    word = word[: -len(suffix)] + repl
            break

    # Step 3.
    for suffix, repl in STEP3:
        if word.endswith(suffix):
            start = len(word) - len(suffix)
            if start >= p1:
                if suffix == "ative":
                    if start >= p2:
                        word = word[:start]
                else:
                    word = word[:start] + repl
            break

    # Step 4.
    for suffix in STEP4:
        if word.endswith(suffix):
            start = len(word) - len(suffix)
            if start >= p2:
                if suffix == "ion":
                    if start >= 1 and word[start - 1] in "st":
                        word = word[:start]
                else:
                    word = word[:start]
            break

    # Step 5.
    if word.endswith("e"):
        start = len(word) - 1
        if start >= p2 or (start >= p1 and not _short_syllable_end(word[:-1])):
            word = word[:-1]
    elif word.endswith("l"):
        start = len(word) - 1
        if start >= p2 and len(word) >= 2 and word[-2] == "l":
            word = word[:-1]

    return word.replace("Y", "y")


@lru_cache(maxsize=1 << 18)
def stem_cached(token: str) -> str:
    """Memoized :func:`stem`; token frequencies are Zipfian, so hits dominate."""
    # A token made only of apostrophes and an "s" can stem to ''; it stays as it
    # is, so that a text keeps its number of tokens.
    return stem(token) or token


def stem_text(text: str | None) -> str:
    """Lowercase, split on white space, stem every token, join with one space."""
    if not text:
        return ""
    return " ".join(stem_cached(t) for t in text.lower().split())
