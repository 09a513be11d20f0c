"""Column expressions and small frame helpers. Nothing here starts a job or leaves the JVM."""
