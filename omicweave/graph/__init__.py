"""Define, merge, store and search property graphs represented as node and edge DataFrames."""
