"""Byte-level BPE pre-tokenization: splits text into words. Merges never cross word boundaries."""

from collections.abc import Iterable

import regex

# Letters and digits assigned after Unicode 16. The tokenizers library treats them as symbols.
NEWER_UNICODE_CHARS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
# List ASCII first as a fast path, so most characters skip the range checks above.
_LETTER = rf"[a-zA-Z[\p{{L}}--[{NEWER_UNICODE_CHARS}]]]"
_DIGIT = rf"[0-9[\p{{N}}--[{NEWER_UNICODE_CHARS}]]]"
_SYMBOL = rf"[^\s{_LETTER}{_DIGIT}]"
WORD_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_DIGIT}+| ?{_SYMBOL}+|\s+(?!\S)|\s+",
    regex.V1,
)


def pre_tokenize(text: str, added_tokens: Iterable[str] = ()) -> list[str]:
    """Split text into words, in order. Added tokens are kept as single words and matched longest first."""
    matched_tokens = sorted(
        (token for token in added_tokens if token in text), key=len, reverse=True
    )
    parts = (
        regex.split(f"({'|'.join(map(regex.escape, matched_tokens))})", text)
        if matched_tokens
        else [text]
    )
    words = []
    for part_idx, part in enumerate(parts):
        words += (
            [part] if part_idx % 2 else WORD_PATTERN.findall(part, concurrent=False)
        )
    return words
