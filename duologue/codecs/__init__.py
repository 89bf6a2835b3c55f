"""Decoders and encoders for single files, which tasks call."""


class DecodeError(ValueError):
    """A file is cut short, or is not in the format that its name promises."""
