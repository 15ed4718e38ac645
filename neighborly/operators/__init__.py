"""DataFrame-to-DataFrame operators of the similarity pipeline."""
