from tabscore.cli import main
from tabscore.llm import jobs

main(modules=[jobs])
