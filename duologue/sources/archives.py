"""Access to tar shard members on any storage backend."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from duologue.codecs.tar import TarMember, deduplicate_members, iter_members
from duologue.common.filesystem import is_http_url
from duologue.common.staging import Staging, create_unique
from duologue.sources import transport

_HELD_BYTES = 64 << 20


class DeferredMembers(NamedTuple):
    """Members that other tasks will read: name suffixes (``endings``) and a copy path ``prefix``."""

    endings: tuple[str, ...] = ()
    prefix: str = ""


def scan_member_bodies(
    shard: transport.Body,
    is_needed: Callable[[str], bool],
    staging: Staging,
    later: DeferredMembers = DeferredMembers(),
) -> dict[TarMember, transport.Body]:
    """Scan a valid shard to its end-of-archive marker in one pass and return each member's body.

    In-memory bytes and files can be re-read, so their members are returned as slices. An HTTP
    server may not support range requests, so needed members are buffered during the scan: in memory
    up to ``_HELD_BYTES``, with the rest spilled to ``staging``. Members matching ``later`` are
    copied only if the server does not support range requests, and those copies outlive this task.
    """
    is_http = isinstance(shard, str) and is_http_url(shard)
    memory_budget = _HELD_BYTES
    bodies = {}
    with transport.open_body(shard) as stream:
        for member in iter_members(stream):
            blocks = transport.read_blocks(stream, member.offset, member.size)
            if member.name.endswith(later.endings) and not transport.has_ranges(stream):
                with create_unique(later.prefix) as (uri, output):
                    output.writelines(blocks)
                bodies[member] = uri
            elif not (is_http and is_needed(member.name)):
                bodies[member] = transport.slice_body(shard, member.offset, member.size)
            elif member.size <= memory_budget:
                bodies[member], memory_budget = (
                    b"".join(blocks),
                    memory_budget - member.size,
                )
            else:
                bodies[member] = staging.keep(blocks)
    return {member: bodies[member] for member in deduplicate_members(bodies)}
