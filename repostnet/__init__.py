"""Clean, repair and analyse crawls of a repost network on Apache Spark.

Terminology used throughout the package:

vertex record
    (id, name, cnt): an account wrote ``cnt`` posts.
relation
    (md5, head_id, head_name, tail_id, tail_name, cnt): the head reposted the tail ``cnt`` times.
key
    A lowercased name with U+0020 removed. The graph identifies accounts by key rather than by id.
known id
    An id that is not null, empty or "0".
link
    A relation with both endpoint names present, plus the keys of those names.
tie
    An undirected edge aggregating all links between two accounts, weighted by their summed count.
arc
    A directed edge (src, dst) of a link or tie, along which graph algorithms send messages.
label
    The smallest key of a connected component or another group of accounts.
"""

__version__ = "0.2.0"
