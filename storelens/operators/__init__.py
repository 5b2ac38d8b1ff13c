"""Table operators over the catalogue and its reviews, as DataFrame transforms."""
