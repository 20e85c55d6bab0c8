"""Graph algorithms, written as joins and aggregations over edge tables."""
