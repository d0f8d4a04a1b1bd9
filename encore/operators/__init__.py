"""DataFrame-to-DataFrame transforms.

Most are pure plans that Spark runs when the caller acts on the result.  A few need a small
answer before they can finish the plan (a total, per-partition row counts) and run one action
for it; the iterative graph algorithms write each step's state to the shared working folder.
"""
