"""Column expressions used by the jobs: all JVM-side, inside whole-stage codegen."""
