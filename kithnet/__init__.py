"""Friendship analytics on Apache Spark: mutual friends, ages and social graph structure.

This module exports the API for the four core reports. Everything else is in the subpackages.
"""

from kithnet.operators.ages import (
    min_friend_age,
    top_users_by_youngest_friend,
    user_ages,
)
from kithnet.operators.graph import FriendGraph, edges, friend_pairs
from kithnet.operators.lists import graph_violations, merge_lists
from kithnet.session import build_session
from kithnet.sources.exports import TextOptions, read_adjacency, read_profiles
from kithnet.sources.reports import read_mutual_friends, read_pair_counts, write_text

__version__ = "0.1.0"

__all__ = [
    "FriendGraph",
    "TextOptions",
    "build_session",
    "edges",
    "friend_pairs",
    "graph_violations",
    "merge_lists",
    "min_friend_age",
    "read_adjacency",
    "read_mutual_friends",
    "read_pair_counts",
    "read_profiles",
    "top_users_by_youngest_friend",
    "user_ages",
    "write_text",
]
