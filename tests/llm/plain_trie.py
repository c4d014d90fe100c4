"""Brute-force reference for the conversation prefix trie, enumerating every prefix."""

import hashlib
from collections import defaultdict


def reference_conversations(rows):
    """Group ``(conv_id, turn, role, text)`` rows into ordered turns per conversation."""
    normalized_rows = [
        (c, n is not None, n or 0, role or "", text or "") for c, n, role, text in rows
    ]
    conversations = defaultdict(tuple)
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations[conv_id] += ((role, text),)
    return dict(conversations)


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    rows = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(prefix)
        )
        leaf_count = sum(child[0] for child in children) or 1
        node_bytes_saved = (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        subtree_bytes_saved = node_bytes_saved + sum(child[1] for child in children)
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(children),
                leaf_count,
                subtree_bytes_saved,
                digest,
            )
        )
        children_by_prefix[prefix[:-1]].append((leaf_count, subtree_bytes_saved))
    return sorted(rows)
