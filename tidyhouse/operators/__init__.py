"""Reusable DataFrame operators: latest versions, activity, ticket matching, as-of lookup, digests."""
