"""Column expressions shared by the operators; all run inside the JVM except HTML entity decoding
and the IDNA encoding of non-ASCII names, which take Arrow-batched Python paths."""
