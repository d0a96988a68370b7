"""Lazy DataFrame transformations that define the silver and gold tables without writing them."""
