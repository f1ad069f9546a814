"""Writers for the jobs' outputs: text files, topics, stores, databases.

Each writer takes a payload DataFrame (built by a job, checkable on its own)
and delivers it from the executors, one connection per partition, batched.
Clients for external stores are created by a factory passed in, so the
same code runs against a real server, a test double, or a file.
"""
