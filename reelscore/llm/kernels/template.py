"""A chat template that renders a whole batch of conversations into a single buffer."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelscore.llm.kernels.text import lengths_to_offsets, raw_bytes, strings_from_bytes

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``before_role``, role, ``after_role``, text and ``after_text``.

    Roles and texts are escaped to prevent marker injection: existing backslashes are doubled, and
    a backslash is inserted after the first character of any occurrence of the ``controls``. The
    loss mask covers the texts of the ``trained_roles``.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "</s>\n"
    # This template's markers, plus the special tokens reserved by common chat tokenizers.
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or ESCAPE in control or control[0] in control[1:]:
                raise ValueError(f"{control!r} cannot be escaped")
        for marker in (self.before_role, self.after_role, self.after_text):
            if not marker.startswith(self.controls):
                raise ValueError(
                    f"the marker {marker!r} must start with a control string"
                )

    def assemble(self, conversations: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
        """Return each conversation's formatted text and its loss mask spans, in code points."""
        turns = conversations.flatten()
        roles, texts = (
            turns.field(name).cast(pa.string()) for name in ("role", "text")
        )
        segments = [
            pa.repeat(self.before_role, len(turns)),
            self._escape(roles, self.before_role, self.after_role),
            pa.repeat(self.after_role, len(turns)),
            self._escape(texts, self.after_role, self.after_text),
            pa.repeat(self.after_text, len(turns)),
        ]
        n_turns = pc.list_value_length(conversations).to_numpy()
        turn_offsets = lengths_to_offsets(n_turns)

        # Scatter each segment type into the buffer with one indexed copy across all turns.
        byte_offsets = _segment_offsets(segments, pc.binary_length)
        buffer = pa.allocate_buffer(byte_offsets[-1])
        target = np.frombuffer(buffer, np.uint8)
        for segment_index, segment in enumerate(segments):
            data, offsets = raw_bytes(segment)
            shifts = byte_offsets[segment_index : -1 : len(segments)] - offsets[:-1]
            target[np.repeat(shifts, np.diff(offsets)) + np.arange(len(data))] = data
        formatted = strings_from_bytes(
            buffer, byte_offsets[turn_offsets * len(segments)]
        )

        char_offsets = _segment_offsets(segments, pc.utf8_length)
        conv_starts = np.repeat(
            char_offsets[turn_offsets[:-1] * len(segments)], n_turns
        )
        *_, start, end = char_offsets[:-1].reshape(-1, len(segments)).T - conv_starts
        is_trained = pc.is_in(roles, pa.array(self.trained_roles, pa.string()))
        spans = (
            pa.record_batch({"start": start, "end": end})
            .to_struct_array()
            .filter(is_trained)
        )
        span_offsets = lengths_to_offsets(is_trained.to_numpy(zero_copy_only=False))[
            turn_offsets
        ]
        return formatted, pa.ListArray.from_arrays(span_offsets, spans)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into ``(role, text)`` pairs."""
        turns = (
            turn[len(self.before_role) :]
            for turn in formatted.split(self.after_text)[:-1]
        )
        return [tuple(map(unescape, turn.split(self.after_role, 1))) for turn in turns]

    def _escape(
        self, strings: pa.Array, left_marker: str, right_marker: str
    ) -> pa.Array:
        strings = pc.replace_substring(strings, ESCAPE, 2 * ESCAPE)
        for control in self.controls:
            strings = pc.replace_substring(
                strings, control, control[0] + ESCAPE + control[1:]
            )
        # A control string could also span the boundary between a string and an adjacent marker.
        for control in self.controls:
            for prefix, suffix in (
                (control[:i], control[i:]) for i in range(1, len(control))
            ):
                if left_marker.endswith(prefix):
                    escaped = pc.binary_join_element_wise("", strings, ESCAPE)
                    strings = pc.if_else(
                        pc.starts_with(strings, suffix), escaped, strings
                    )
                if right_marker.startswith(suffix):
                    escaped = pc.binary_join_element_wise(strings, "", ESCAPE)
                    strings = pc.if_else(
                        pc.ends_with(strings, prefix), escaped, strings
                    )
        return strings


def unescape(text: str) -> str:
    """Reverse the escaping applied to a role or text during formatting."""
    return re.sub(rf"(?s){re.escape(ESCAPE)}(.?)", r"\1", text)


def _segment_offsets(segments: list[pa.Array], length_fn) -> np.ndarray:
    """Return the start offset of each segment in turn order, followed by the final end offset."""
    return lengths_to_offsets(
        np.column_stack([length_fn(segment).to_numpy() for segment in segments]).ravel()
    )
