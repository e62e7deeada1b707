"""Column builders: expressions applied to whole tables, all JVM-side except
the normal distribution helpers, which wrap the standard library."""
