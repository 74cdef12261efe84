"""DataFrame-in, DataFrame-out operators on friend lists, friendships and profiles.

The operators share these input names:

* ``adjacency``: ``(user_id, friends array<bigint>)``, possibly several rows per user.
* ``links``: ``(user_id, friend_id[, listed_at])``, one row per friend list entry.
  Nulls, duplicates, self-links and one-sided entries are all allowed, and ``adjacency`` may be
  passed instead.
* ``profiles``: ``(user_id, name, address, state, birth_date)``, one row per user.
* ``graph``: a :class:`~kithnet.operators.graph.FriendGraph` of reciprocal friendships.
"""
