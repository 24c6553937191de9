"""Chat template for rendering a turn's typed content parts as text and parsing the result.

Turns included in the loss are rendered as ``<s>role[REPLY]content</s>``, and all others as
``<s>role[INST]content[/INST]``. Attachments appear in the content as placeholders.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

TURN_START = "<s>"
PROMPT_MARKERS = ("[INST]", "[/INST]")
REPLY_MARKERS = ("[REPLY]", "</s>")
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
CONTROL_STRINGS = (TURN_START, *PROMPT_MARKERS, *REPLY_MARKERS, *PLACEHOLDERS.values())

_MARKERS_PER_TURN = 3
_MARKER_PATTERN = re.compile(
    "|".join(map(re.escape, (TURN_START, *PROMPT_MARKERS, *REPLY_MARKERS)))
)
_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_UNESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Insert a backslash into each control string and double any existing backslashes."""
    return _ESCAPE_PATTERN.sub(lambda match: match[0][0] + "\\" + match[0][1:], text)


def unescape(text: str) -> str:
    """Reverse ``escape``, restoring the original text exactly."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into one ``(role, content)`` pair per turn."""
    fields = _MARKER_PATTERN.split(formatted)
    roles = fields[1::_MARKERS_PER_TURN]
    contents = fields[2::_MARKERS_PER_TURN]
    return zip(map(unescape, roles), map(unescape, contents))


@dataclass(frozen=True)
class MediaTokenCosts:
    """Settings for how many tokens a model's encoders produce for each media placeholder."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    tokens_if_unmeasured: int = 256


class Attachment(NamedTuple):
    """A media attachment and the code point offset of its placeholder."""

    kind: str
    uri: str | None
    n_tokens: int
    offset: int = 0


class Turn(NamedTuple):
    """A formatted turn and the code point range of its content."""

    text: str
    content_start: int
    content_end: int
    attachments: list[Attachment]
    n_tokens: int


class PartVisitor:
    """Flattens content parts. Each ``visit_<kind>`` returns plain text or an attachment."""

    def __init__(
        self,
        count_tokens: Callable[[str], int],
        costs: MediaTokenCosts = MediaTokenCosts(),
    ):
        self._count_tokens = count_tokens
        self._costs = costs

    def visit(self, part: Mapping) -> str | Attachment:
        """Dispatch on the part's kind, falling back to ``visit_text`` for unknown kinds."""
        return getattr(self, f"visit_{part.get('kind')}", self.visit_text)(part)

    def visit_text(self, part: Mapping) -> str:
        return part.get("text") or ""

    def visit_image(self, part: Mapping) -> Attachment:
        patch_size = self._costs.patch_pixels
        return self._attachment(
            part, ["width", "height"], lambda pixels: pixels / patch_size
        )

    def visit_audio(self, part: Mapping) -> Attachment:
        rate = self._costs.tokens_per_second
        return self._attachment(
            part, ["seconds"], lambda seconds: round(seconds * rate, 6)
        )

    def visit_document(self, part: Mapping) -> Attachment:
        return self._attachment(
            part, ["pages"], lambda pages: pages * self._costs.tokens_per_page
        )

    def _attachment(
        self,
        part: Mapping,
        size_fields: list[str],
        size_to_tokens: Callable[[float], float],
    ) -> Attachment:
        sizes = [part.get(name) or 0 for name in size_fields]
        n_tokens = self._costs.tokens_if_unmeasured
        if all(0 < size < math.inf for size in sizes):
            n_tokens = math.prod(math.ceil(size_to_tokens(size)) for size in sizes)
        return Attachment(part["kind"], part.get("uri"), n_tokens)

    def format_turn(
        self, role: str, parts: Iterable[Mapping | None], include_in_loss: bool
    ) -> Turn:
        """Format a turn, counting one token per marker and placeholders at their expanded size."""
        opening, closing = REPLY_MARKERS if include_in_loss else PROMPT_MARKERS
        text = TURN_START + escape(role) + opening
        content_start, attachments = len(text), []
        n_tokens = _MARKERS_PER_TURN + self._count_tokens(escape(role))
        # Escape adjacent text parts together, since a control string could span their boundary.
        for part_type, group in groupby(map(self.visit, filter(None, parts)), type):
            if part_type is str:
                escaped = escape("".join(group))
                text += escaped
                n_tokens += self._count_tokens(escaped)
                continue
            for attachment in group:
                attachments.append(attachment._replace(offset=len(text)))
                text += PLACEHOLDERS[attachment.kind]
                n_tokens += attachment.n_tokens
        return Turn(text + closing, content_start, len(text), attachments, n_tokens)
