"""Column expressions for time, geometry and text. All of them run inside the JVM."""
