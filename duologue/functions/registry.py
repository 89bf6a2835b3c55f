"""Registry of the 50 objects that the object store may hold for a recording.

A set of objects is encoded as a bitmask over their ordinals. Sets can then be merged with
``bit_or`` and counted with ``bit_count``, which avoids shuffling 50 rows per recording.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, inline

from duologue.functions.keys import KEY_PATTERNS

# Object store groups, each with its file extension and features.
_MOVEMENT_FEATURES = (
    "EmotionArousalToken",
    "EmotionValenceToken",
    "FAUToken",
    "FAUValue",
    "alignment_head_rotation",
    "alignment_translation",
    "emotion_arousal",
    "emotion_scores",
    "emotion_valence",
    "expression",
    "frame_latent",
    "gaze_encodings",
    "head_encodings",
    "hypernet_features",
    "is_valid",
)
_BODY_FEATURES = (
    "body_pose",
    "global_orient",
    "is_valid",
    "left_hand_pose",
    "right_hand_pose",
    "translation",
)
OBJECT_GROUPS = {
    "audio": ("wav", ("audio",)),
    "video": ("mp4", ("video",)),
    "smplh": ("npy", _BODY_FEATURES),
    "boxes_and_keypoints": ("npy", ("box", "is_valid_box", "keypoints")),
    "movement": ("npy", _MOVEMENT_FEATURES),
    "movement_v4": ("npy", (*_MOVEMENT_FEATURES, "is_occluded", "pred_vertices")),
    "metadata": ("jsonl", ("transcript", "vad")),
    "annotations": ("json", ("1P-IS", "1P-R", "3P-IS", "3P-R", "3P-V")),
}
MEDIA_GROUPS = ("audio", "video")
TENSOR_GROUPS = tuple(
    group for group, (extension, _) in OBJECT_GROUPS.items() if extension == "npy"
)
FRAMES_PER_SECOND = 30


class ObjectKind(NamedTuple):
    """A type of object stored for a recording."""

    group: str
    feature: str
    extension: str

    @property
    def directory(self) -> str:
        """The object's directory, relative to ``<label>/<split>/``."""
        return (
            self.group if self.group in MEDIA_GROUPS else f"{self.group}/{self.feature}"
        )

    @property
    def key(self) -> str:
        """The object's key within a bundle."""
        return f"{self.group}:{self.feature}"


REGISTRY = tuple(
    ObjectKind(group, feature, extension)
    for group, (extension, features) in OBJECT_GROUPS.items()
    for feature in features
)


def build_object_mask(*groups: str, feature_prefix: str = "") -> int:
    """Build a bitmask of the objects in the given groups, optionally filtered by feature prefix."""
    return sum(
        1 << ordinal
        for ordinal, kind in enumerate(REGISTRY)
        if kind.group in groups and kind.feature.startswith(feature_prefix)
    )


ALL_OBJECTS_MASK = build_object_mask(*OBJECT_GROUPS)

# Feature groups that can be requested in addition to audio and video.
FEATURE_GROUP_MASKS = {
    group: build_object_mask(group)
    for group in OBJECT_GROUPS
    if group not in MEDIA_GROUPS
} | {"features": build_object_mask(*TENSOR_GROUPS)}


def build_selection_mask(
    include_video: bool = True, feature_groups: Iterable[str] | None = None
) -> int:
    """Build a bitmask of audio, optional video and the given feature groups (all if None)."""
    mask = (
        build_object_mask(*MEDIA_GROUPS)
        if include_video
        else build_object_mask("audio")
    )
    for name in FEATURE_GROUP_MASKS if feature_groups is None else feature_groups:
        if name not in FEATURE_GROUP_MASKS:
            raise ValueError(
                f"Unknown feature group {name!r}; choose from {', '.join(FEATURE_GROUP_MASKS)}"
            )
        mask |= FEATURE_GROUP_MASKS[name]
    return mask


def requested_objects_mask() -> Column:
    """Compute ``build_selection_mask`` from a request's columns, ignoring unknown groups."""
    terms = [
        f"{build_object_mask('audio')}L",
        f"IF(include_video <=> false, 0L, {build_object_mask('video')}L)",
    ]
    terms += [
        f"IF(feature_groups IS NULL OR array_contains(feature_groups, '{name}'), {mask}L, 0L)"
        for name, mask in FEATURE_GROUP_MASKS.items()
    ]
    return expr(" | ".join(terms))


def explode_objects(mask: int = ALL_OBJECTS_MASK) -> Column:
    """Generate one row per object in ``mask`` for each input row."""
    structs_sql = ", ".join(
        f"({ordinal}, '{kind.group}', '{kind.feature}', '{kind.directory}', '{kind.extension}')"
        for ordinal, kind in enumerate(REGISTRY)
        if mask >> ordinal & 1
    )
    return inline(expr(f"array({structs_sql})")).alias(
        "ordinal", "object_group", "feature", "directory", "extension"
    )


def object_ordinal() -> Column:
    """Look up an object's ordinal from the ``object_group`` and ``feature`` columns."""
    keys_sql = ", ".join(f"'{kind.key}'" for kind in REGISTRY)
    return expr(
        f"int(array_position(array({keys_sql}), concat(object_group, ':', feature)) - 1)"
    )


def path_pattern(*groups: str) -> str:
    """Build a regex that matches object paths in the given groups, for any label and split."""
    patterns = []
    for group in groups:
        extension, features = OBJECT_GROUPS[group]
        directory = (
            group if group in MEDIA_GROUPS else f"{group}/(?:{'|'.join(features)})"
        )
        patterns.append(rf"{directory}/{KEY_PATTERNS['file']}[^/]*\.{extension}")
    return rf"^[^/]++/[^/]++/(?:{'|'.join(patterns)})\z"
