"""Parse SPDX License List templates, to scan for licenses beyond the built-in ones."""

import re

from tallyard.llm.license_templates import FULL_TEXT, Template

_SPDX_TOKEN_PATTERN = re.compile(
    r"""(?P<begin><<beginOptional[^>]*>>)
      | (?P<end><<endOptional>>)
      | <<var;.*?original=(?P<original>.*?);\s*match="?(?P<pattern>.*?)"?>>
      | (?P<text>(?:(?!<<(?:beginOptional|endOptional|var;)).)+)
      | (?P<broken>.)""",
    re.DOTALL | re.VERBOSE,
)
_WORD_PATTERN = re.compile(r'"?[0-9A-Za-z\x80-\U0010ffff]+"?')
_LITERAL_ALTERNATIVES_PATTERN = re.compile(r"[A-Za-z0-9 ,|-]+")


def parse_spdx_template(
    label: str, source: str, spare_words: int = 8, evidence: float = FULL_TEXT
) -> Template:
    """Parse a template with ``<<beginOptional>>``, ``<<endOptional>>`` and ``<<var;...>>`` tags between words.

    A variable whose pattern contains only literal alternatives matches those. Any other variable matches from zero
    words up to its original word count plus ``spare_words``. Regions before the first and after the last required word
    are dropped, since a license can match anywhere in a text. Raises ``ValueError`` if a tag is malformed or the source
    has no required text.
    """
    parts, required_indices, depth = [], [], 0
    for token in _SPDX_TOKEN_PATTERN.finditer(source):
        depth += bool(token["begin"]) - bool(token["end"])
        if token["broken"] or depth < 0:
            raise ValueError(
                f"the template of {label} has a broken tag at character {token.start()}"
            )
        parts.append(_to_template_markup(token, spare_words))
        if token["text"] and parts[-1] and depth == 0:
            required_indices.append(len(parts) - 1)
    if depth or not required_indices:
        raise ValueError(
            f"the template of {label} has {'an unclosed region' if depth else 'no mandatory wording'}"
        )
    return Template(
        label, evidence, " ".join(parts[required_indices[0] : required_indices[-1] + 1])
    )


def _to_template_markup(token: re.Match, spare_words: int) -> str:
    if token["begin"] or token["end"]:
        return "[" if token["begin"] else "]"
    if token["text"]:
        return " ".join(_WORD_PATTERN.findall(token["text"]))
    if _LITERAL_ALTERNATIVES_PATTERN.fullmatch(token["pattern"]):
        return f"({token['pattern']})"
    return f"[<variable:{len(_WORD_PATTERN.findall(token['original'])) + spare_words}>]"
