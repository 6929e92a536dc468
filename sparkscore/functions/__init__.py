"""Column expressions composed of Spark built-in functions, evaluated entirely in the JVM."""
