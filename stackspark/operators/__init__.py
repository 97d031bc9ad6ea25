"""DataFrame operators over image stacks: validation, pixels, pairs, NCC, k-NN, merging."""
