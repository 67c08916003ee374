from tabscore.cli import main

main()
