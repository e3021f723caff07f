"""Black-box chat templates: turn offsets are inferred from rendered output, without inspecting the template."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple


class Message(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A function that renders messages to text, and the control strings reserved for it.

    Roles and texts are escaped before rendering: a backslash is inserted after every backslash and after the first
    character of every control string, so message content cannot contain a control string.
    """

    render: Callable[[Sequence[Message]], str]
    control_strings: tuple[str, ...] = ()

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters, none of them a backslash"
            )

    def escape(self, text: str) -> str:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :meth:`ChatTemplate.escape`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _render_tagged(messages: Sequence[Message]) -> str:
    return "".join([f"<turn>{role}<text>{text}</turn>\n" for role, text in messages])


TAGGED_TEMPLATE = ChatTemplate(_render_tagged, ("<turn>", "<text>", "</turn>"))


def parse_tagged(formatted: str) -> list[Message]:
    """Parse text rendered with :data:`TAGGED_TEMPLATE` back into the original messages."""
    turns = (
        turn.removeprefix("<turn>").split("<text>")
        for turn in formatted.split("</turn>\n")[:-1]
    )
    return [Message(unescape(role), unescape(text)) for role, text in turns]


class TurnSpan(NamedTuple):
    """Offsets of a turn including its markers, and of its text alone. End offsets are exclusive."""

    start: int | None
    end: int | None
    text_start: int
    text_end: int


class RenderResult(NamedTuple):
    """Rendered text and turn spans. ``rewritten_at`` is the first turn that changed earlier output, if any."""

    text: str
    spans: list[TurnSpan]
    rewritten_at: int | None


# A Unicode noncharacter, substituted for a turn's text to locate it in the rendered output.
_PROBE_CHAR = "\ufdd0"


def _find_text_span(
    template: ChatTemplate, messages: Sequence[Message], turn: int, output: str
) -> tuple[int, int] | None:
    """Return the span of ``output`` that depends on a turn's text, or None if the template omits that text."""
    probe = _PROBE_CHAR
    while probe in output:
        probe += "\ufdd1" * len(probe)
    probe_output = template.render(
        [*messages[:turn], Message(messages[turn].role, probe), *messages[turn + 1 :]]
    )
    prefix, found, suffix = probe_output.rpartition(probe)
    if not found:
        return None
    start = len(prefix if output.startswith(prefix) else commonprefix([prefix, output]))
    suffix_length = len(
        suffix
        if output.endswith(suffix)
        else commonprefix([suffix[::-1], output[::-1]])
    )
    return start, max(start, len(output) - suffix_length)


def render_turns(
    template: ChatTemplate, messages: Sequence[Message], context_size: int = 0
) -> RenderResult:
    """Render a conversation incrementally, taking each turn's span from the text it appends to the output.

    If an output does not start with the previous one, the template rewrites history. Each span's ``start`` and
    ``end`` are then None, and texts are located in the final output; omitted texts get an empty span.
    The first ``context_size`` messages are passed to the template but excluded from the result.
    """
    escaped = [
        Message(template.escape(role), template.escape(text)) for role, text in messages
    ]
    context_text = output = (
        template.render(escaped[:context_size]) if context_size else ""
    )
    spans, rewritten_at = [], None
    for turn in range(context_size, len(escaped)):
        prev_output, output = output, template.render(escaped[: turn + 1])
        if not output.startswith(prev_output):
            rewritten_at = turn - context_size
            break
        text_span = _find_text_span(template, escaped[: turn + 1], turn, output) or (
            len(output),
            len(output),
        )
        spans.append(
            TurnSpan(
                *(
                    offset - len(context_text)
                    for offset in (len(prev_output), len(output), *text_span)
                )
            )
        )
    if rewritten_at is not None:
        output = template.render(escaped)
        context_text = commonprefix([context_text, output])
        text_spans = (
            _find_text_span(template, escaped, turn, output) or (0, 0)
            for turn in range(context_size, len(escaped))
        )
        spans = [
            TurnSpan(
                None, None, *(max(offset - len(context_text), 0) for offset in span)
            )
            for span in text_spans
        ]
    return RenderResult(output[len(context_text) :], spans, rewritten_at)
