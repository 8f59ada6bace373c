"""Clustering operators. Each point is a row with a ``track_id`` and a ``features`` array of finite doubles."""
