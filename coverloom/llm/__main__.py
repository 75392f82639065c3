from coverloom.cli import main
from coverloom.llm import jobs

main(available={name: getattr(jobs, name) for name in jobs.__all__}, about=jobs.__doc__)
