"""Bounded-size sketches for metrics whose exact computation would shuffle every user id."""
