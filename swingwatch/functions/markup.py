"""Parser for a single HTML page. ``swingwatch.functions.html`` runs it on the executors.

Nesting requires a stack of open tags, which no built-in Spark function offers. Parsing is lenient:
an end tag closes everything up to the nearest matching open tag and is ignored if there is none,
nothing closes implicitly, and comments, scripts and styles yield neither elements nor text.
"""

import re
from html import unescape

# Elements that never have content, including obsolete ones.
VOID_TAGS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex keygen link "
    "menuitem meta nextid param source spacer track wbr".split()
)
PREFORMATTED_TAGS = ("pre", "textarea")
ASCII_WHITESPACE = " \t\n\f\r"

# To keep matching linear in the page length, quantifiers are possessive and unterminated markup
# may match to the end of a truncated page.
_ATTRIBUTES_PATTERN = (
    r"""(?: [^>=/]++ | /(?!>) | =\s*+ (?: "[^"]*+" | '[^']*+' | [^\s>]*+ ) )*+"""
)
_MARKUP_RE = re.compile(
    rf"""< (?: (script|style) (?=[\s/>]) {_ATTRIBUTES_PATTERN} > .*? (?: </\s*\1\s*> | \Z )
             | ([a-z][^\s/>]*+) ({_ATTRIBUTES_PATTERN}) (/?> | \Z)
             | /\s*+ ([a-z][^\s/>]*+) [^>]*+ >?
             | !-- .*? (?: --\s*> | \Z )
             | !\[CDATA\[ .*? (?: \]\]> | \Z )
             | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_OVERLONG_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def find_elements(page: str, tag: str) -> tuple[str, list[list]]:
    """Return the text inside all ``tag`` elements, and ``[attributes, start, end]`` for each.

    Elements are ordered by start tag and hold offsets into one shared string, so deep nesting
    uses no extra memory.
    """
    fragments, offset, elements = [], 0, []
    stack = []
    open_elements = []
    depth = dict.fromkeys(PREFORMATTED_TAGS, 0)
    tokens = iter(_MARKUP_RE.split(page) + [None] * _MARKUP_RE.groups)
    for text, _, start_tag, attributes, terminator, end_tag in zip(
        *[tokens] * (_MARKUP_RE.groups + 1)
    ):
        if text and open_elements:
            text = _decode_entities(text)
            if (
                text
                and not text.strip(ASCII_WHITESPACE)
                and not any(map(depth.get, PREFORMATTED_TAGS))
            ):
                text = "\n" if "\n" in text else " "
            fragments.append(text)
            offset += len(text)
        if terminator:
            name = start_tag.lower()
            if name == tag:
                elements.append([attributes, offset, offset])
            if terminator == ">" and name not in VOID_TAGS:
                stack.append(name)
                depth[name] = depth.get(name, 0) + 1
                if name == tag:
                    open_elements.append(elements[-1])
        elif end_tag and depth.get(end_tag := end_tag.lower()):
            name = None
            while name != end_tag:
                name = stack.pop()
                depth[name] -= 1
                if name == tag:
                    open_elements.pop()[2] = offset
    for element in open_elements:
        element[2] = offset
    return "".join(fragments), elements


def list_items(page: str) -> tuple[str, list[tuple]]:
    """Return the text inside all list items, and a 1-based ``(start, length)`` for each."""
    text, items = find_elements(page, "li")
    return text, [(start + 1, end - start) for _, start, end in items]


def item_lines(page: str) -> str:
    """Return a single string containing every line of every list item.

    Unclosed items nest, so their combined text grows quadratically with the item count. A nested
    item contributes only its first and last line, since its parent already covers the rest.
    """
    text, items = find_elements(page, "li")
    parts, max_end = [], 0
    for _, start, end in items:
        if end <= max_end and (first_newline := text.find("\n", start, end)) >= 0:
            parts += (
                text[start:first_newline],
                text[text.rfind("\n", start, end) + 1 : end],
            )
        else:
            parts.append(text[start:end])
            max_end = max(max_end, end)
    return "\n".join(parts)


def links(page: str) -> tuple[str, list[tuple]]:
    """Return the text inside all anchors, and a 1-based ``(href, start, length)`` for each."""
    text, anchors = find_elements(page, "a")
    return text, [
        (_extract_href(attributes), start + 1, end - start)
        for attributes, start, end in anchors
    ]


def _extract_href(attributes: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE_RE.findall(attributes)
    ):
        if name.lower() == "href":
            return _decode_entities(double_quoted or single_quoted or unquoted)
    return None


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, so truncate numeric character references.
    # Eight digits already exceed the largest code point.
    return unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text) if "&#" in text else text)
