"""Load, store and audit the metabolite graph and the reaction graph."""
