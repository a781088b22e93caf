"""DataFrame-to-DataFrame operators. Only sources and the jobs package do I/O."""
